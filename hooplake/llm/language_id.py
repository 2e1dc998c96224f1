"""Compression-based language identification.

Each language is modelled by a zstandard raw-content dictionary built from sample text. A document
is compressed with every dictionary and assigned the language with the smallest output (Benedetto,
Caglioti and Loreto, "Language trees and zipping", 2002). The document is rejected if the margin
over the second-best language is too small.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    desc,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    shiftright,
    sort_array,
    substring,
    xxhash64,
)

from hooplake.llm.compression import CHUNK_BYTES, build_dictionary_compressor
from hooplake.llm.execution import column, cache_per_worker, text_bytes

UNDETERMINED = "und"
MOST_LANGUAGES = 512
LEAST_MARGIN = 0.02

_SPACES = bytes.maketrans(string.whitespace.encode(), b" " * len(string.whitespace))
_NOT_LANGUAGE = (string.punctuation.replace("'", "") + string.digits).encode()
_VERDICT = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def train_dictionaries(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    dictionary_bytes: int = 128 << 10,
    max_passages: int = 256,
    passage_chars: int = 1_024,
) -> dict[str, bytes]:
    """Train one dictionary per language, ordered by descending row count.

    The training sample is bounded: per language, one passage of up to ``passage_chars`` from each
    of at most ``max_passages`` texts. Sampling depends only on the text hash, so duplicates are
    sampled once and row order and partitioning have no effect. Rows with no label or no letters are
    ignored. More than ``MOST_LANGUAGES`` labels raise ``ValueError``, to bound the broadcast size.
    """
    text = column(text_column)
    label = column(label_column).cast("string")
    text_hash = xxhash64(text)
    start = pmod(
        shiftright(text_hash, 16), greatest(length(text) - passage_chars, lit(1))
    )
    passage = substring(text, start.cast("int") + 1, passage_chars).cast("binary")
    candidates = labelled_df.filter(label.isNotNull() & text.rlike(r"\p{L}")).select(
        label.alias("lang"), text_hash.alias("draw"), passage.alias("passage")
    )
    sample = candidates.groupBy("lang", pmod("draw", lit(max_passages))).agg(
        min_by("passage", "draw").alias("passage"), count("*").alias("rows")
    )
    languages = sample.groupBy("lang").agg(
        sort_array(collect_list("passage")).alias("passages"),
        F.sum("rows").alias("rows"),
    )
    language_rows = languages.orderBy(desc("rows"), "lang").take(MOST_LANGUAGES + 1)
    if len(language_rows) > MOST_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MOST_LANGUAGES} values")
    return {
        row.lang: _build_dictionary(row.passages, dictionary_bytes)
        for row in language_rows
    }


def _build_dictionary(passages: list[bytes], size: int) -> bytes:
    max_bytes = size // len(passages)
    return b"".join(
        _normalise_text(passage.decode(errors="replace"))[:max_bytes]
        for passage in passages
    )


def _normalise_text(text: str) -> bytes:
    """Lowercase text, map whitespace to spaces and drop language-neutral digits and punctuation."""
    return f" {text.lower()} ".encode().translate(_SPACES, _NOT_LANGUAGE)


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self._languages = list(dictionaries)
        self._compressors = [
            build_dictionary_compressor(text, level=6, shortest_match=4)
            for text in dictionaries.values()
        ]
        self._least_margin = min_margin

    def __call__(self, raw_bytes: bytes) -> tuple[str, float, bool]:
        text = raw_bytes.decode(errors="replace")
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        # Compress in chunks so that a long text matches against the dictionary, not itself.
        normalised = memoryview(_normalise_text(text))
        chunks = [
            normalised[i : i + CHUNK_BYTES]
            for i in range(0, len(normalised), CHUNK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in self._compressors
        ]
        best_size, second_best_size, *_ = sorted([*sizes, float("inf")])
        margin = 1 - best_size / second_best_size
        return (
            self._languages[sizes.index(best_size)],
            margin,
            margin < self._least_margin,
        )


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = LEAST_MARGIN,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` based on each full text, without a shuffle.

    ``score`` (0 to 1) is the relative reduction in compressed size from the second-best language to
    the best; it is 1 if there is only one language. Documents scoring below ``min_margin`` are
    rejected, and their ``lang_pred`` is only a best guess. Ties are broken by dictionary order.

    Texts that are null or have no letters are labelled ``und``, scored 0 and rejected, as are all
    texts if ``dictionaries`` is empty. Duplicate rows get the same prediction. Existing columns
    with the three output names are overwritten; others pass through. Empty input yields no rows.
    """
    prediction = _predict_language(docs, dictionaries, min_margin, text_column)
    return docs.withColumns({name: prediction[name] for name in _VERDICT.names})


def drop_rejected(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = LEAST_MARGIN,
    text_column: str = "text",
) -> DataFrame:
    """Filter out the rows that ``identify_language`` rejects, leaving the rest unchanged."""
    return docs.filter(
        ~_predict_language(docs, dictionaries, min_margin, text_column)["rejected"]
    )


def _predict_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float,
    text_column: str,
) -> Column:
    get_classifier = cache_per_worker(
        docs.sparkSession, _Classifier, dict(dictionaries), min_margin
    )

    @arrow_udf("lang_pred STRING, score DOUBLE, rejected BOOLEAN")
    def classify(texts: pa.Array) -> pa.Array:
        classifier = get_classifier()
        return pa.array([classifier(text.as_py()) for text in texts], _VERDICT)

    return classify(text_bytes(text_column))
