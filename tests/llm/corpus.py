"""Synthetic test documents and reference implementations of the corpus operators."""

import os
import random
import re
from functools import cache
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hooplake.sources.storage import create_local_relation

DOCS_SCHEMA = "doc_id LONG, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "a ",
    "  two  gaps \t and\r\nbreaks \n",
    "<|endoftext|> in <s>the</s> text<|startoftext|>.",
    "ΟΔΟΣ İstanbul ß é ́ ﬁ ① 😀 日本語 のテキスト。   x y",
    "a▁ b ▁c \x00 \x1c d",
    "it's 'em, we'll... 1,234.56!? a.b,c",
    "x" * 3_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id key row page size hash place block rank count queue draw words lines kept spans label "
    "group order range digest text_hash component _lookup_host _lookup_doc_id a.b"
).split()


def table(spark, rows, schema=DOCS_SCHEMA, parts=3):
    return create_local_relation(spark, rows, schema).repartition(parts)


def with_conflicting_columns(df, *extra_columns):
    return df.withColumns(
        {name: lit("clash") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def random_words(seed, count, vocab_size=50_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def read_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def library_encoder(name):
    """Return a function that encodes a full text to token IDs using the tokenizer's own library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: processor.encode(text or "")
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_near_duplicate_groups(docs, width, threshold_percent):
    """Group near-duplicate documents by all-pairs Jaccard similarity.

    Return each document's ID, its shingle count, the minimum ID in its group and whether it is kept.
    """
    sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for (a, x), (b, y) in combinations(sets.items(), 2):
        if groups[a] is groups[b] or 100 * min(
            len(x), len(y)
        ) < threshold_percent * max(len(x), len(y), 1):
            continue
        if (100 + threshold_percent) * len(x & y) >= threshold_percent * (
            len(x) + len(y)
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]
