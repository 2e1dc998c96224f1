"""Detect and remove benchmark contamination in training text, using only built-in functions.

Texts are tokenised into words by lowercasing A-Z and splitting on non-alphanumeric ASCII. A window
is an n-gram of ``window_words`` words from a benchmark item, or the whole item if it is shorter.
Window hashes are broadcast and looked up at every position of every document. Each hash match is
verified against the window's text to rule out collisions. Only matches are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from hooplake.llm.execution import column, stage
from hooplake.operators.joins import join_lookup

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Estimated broadcast hash table overhead per window (excluding its words) and per item id.
_ENTRY_BYTES, _ITEM_BYTES = 96, 16


def normalised_words(text: Column) -> Column:
    """Tokenise text into words, lowercasing only A-Z. Null text yields an empty array."""
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    is_ascii = length(text) == octet_length(text)
    lowered = when(is_ascii, lower(text)).otherwise(
        translate(text, _UPPER, _UPPER.lower())
    )
    return regexp_extract_all(coalesce(lowered, lit("")), lit(f"[^{_SEPARATORS}]+"), 0)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = 64 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report each document's n-gram overlap with ``benchmark`` (columns ``item_id`` and ``text``).

    Returns one row per document: ``doc_id``, ``text_hash``, ``n_words``, the merged ``spans`` of
    matched words (``first`` zero-based, ``end`` exclusive), the matched word count ``n_hit``, the
    sorted string ids of the matched ``items``, and ``contaminated``. If the windows exceed
    ``broadcast_bytes``, they are broadcast in buckets of that size, with one document scan each.

    Null and empty texts have no words in either input. Items with a null id still match but are
    not listed. Rows with the same id and text count as one document, even if the id is null. Other
    columns are ignored. Empty ``docs`` yields no rows, and an empty benchmark matches nothing.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    words_df = docs.select(
        column(id_column).alias("doc_id"),
        xxhash64(column(text_column)).alias("text_hash"),
        normalised_words(column(text_column)).alias("words"),
    )
    windows = stage(_benchmark_windows(benchmark, window_words), "windows").rows
    [(total_bytes,)] = windows.agg(F.sum("bytes")).collect()
    n_buckets = (total_bytes or 0) // broadcast_bytes + 1
    scans = [
        _scan(words_df, windows.filter(pmod("hash", lit(n_buckets)) == i))
        for i in range(n_buckets)
    ]
    # Materialise all but one scan so that only one bucket is in memory at a time.
    matches = reduce(
        DataFrame.union, [stage(scan, "hits").rows for scan in scans[1:]], scans[0]
    )

    report = matches.groupBy("doc_id", "text_hash", "n_words").agg(
        collect_set("hit").alias("hits"),
        sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
    )
    report = report.withColumns(
        {"firsts": sort_array("hits.first"), "ends": sort_array("hits.end")}
    ).withColumn("spans", _merge_spans(col("firsts"), col("ends")))
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.first
    )
    contaminated = (size("hits") > 0).alias("contaminated")
    return report.select(
        "doc_id",
        "text_hash",
        "n_words",
        "spans",
        n_hit.alias("n_hit"),
        "items",
        contaminated,
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct benchmark windows with their hash, first-word hash and item ids."""
    items = benchmark.select(
        col("item_id").cast("string"), normalised_words(col("text")).alias("words")
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = (
        items.withColumn("start", explode(starts))
        .groupBy(F.slice("words", "start", window_words).alias("window"))
        .agg(sort_array(collect_set("item_id")).alias("items"))
    )
    content_bytes = octet_length(concat_ws(" ", "window", "items"))
    return windows.select(
        xxhash64("window").alias("hash"),
        xxhash64(col("window")[0]).alias("opening"),
        concat_ws(" ", "window").alias("wording"),
        size("window").alias("length"),
        "items",
        (content_bytes + _ENTRY_BYTES + _ITEM_BYTES * size("items")).alias("bytes"),
    )


def _scan(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return a row per verified match, plus each document's first position to retain clean ones.

    Each word is checked only against the lengths of windows that start with it. All steps run in
    a single codegen stage, where a document's exploded rows share its word array.
    """
    lengths_by_first_word = windows.groupBy("opening").agg(
        collect_set("length").alias("lengths")
    )
    ngram = F.slice("words", col("place") + 1, col("tried"))
    candidates = (
        docs.select("*", posexplode_outer("words").alias("place", "word"))
        .join(
            broadcast(lengths_by_first_word), xxhash64("word") == col("opening"), "left"
        )
        .withColumn("tried", explode_outer("lengths"))
        .join(
            broadcast(windows.drop("opening")), xxhash64(ngram) == col("hash"), "left"
        )
    )
    is_match = col("wording").isNotNull() & (col("wording") == concat_ws(" ", ngram))
    span = struct(col("place").alias("first"), expr("place + length").alias("end"))
    return candidates.filter(is_match | (coalesce("place", lit(0)) == 0)).select(
        "doc_id",
        "text_hash",
        size("words").cast("long").alias("n_words"),
        when(is_match, span).alias("hit"),
        when(is_match, col("items")).alias("items"),
    )


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent intervals, given their sorted starts and sorted ends."""
    span_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    span_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    return zip_with(
        span_starts, span_ends, lambda a, b: struct(a.alias("first"), b.alias("end"))
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Remove contaminated ``"documents"``, or only their matched ``"spans"``, from ``docs``.

    A span is removed from its first word up to the next retained word; the rest of the text is
    untouched. Clean rows, including duplicates and nulls, and all other columns pass through
    unchanged. ``options`` are forwarded to ``find_contamination``.
    """
    if remove not in ("documents", "spans"):
        raise ValueError('remove either "documents" or "spans"')
    column_kwargs = {"id_column": id_column, "text_column": text_column}
    report = find_contamination(docs, benchmark, **column_kwargs, **options).filter(
        "contaminated"
    )
    contaminated_df = stage(
        report.select("doc_id", "text_hash", "spans"), "contaminated"
    ).rows
    keyed_df = docs.select(
        column(id_column).alias("doc_id"),
        xxhash64(column(text_column)).alias("text_hash"),
        struct(*map(column, docs.columns)).alias("row"),
    )
    joined_df = join_lookup(keyed_df, contaminated_df, ["doc_id", "text_hash"])
    if remove == "documents":
        return joined_df.filter(col("spans").isNull()).select("row.*")
    fields = {name: col("row")[name] for name in docs.columns}
    text, spans = fields[text_column], col("spans")
    fields[text_column] = when(spans.isNull(), text).otherwise(
        _remove_spans(text, spans)
    )
    return joined_df.select(*(value.alias(name) for name, value in fields.items()))


def _remove_spans(text: Column, spans: Column) -> Column:
    # Token 0 is the text before the first word; token i + 1 is word i plus its trailing separators.
    tokens = split(concat(lit(" "), text), f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])")
    keep_starts = array_prepend(transform(spans, lambda span: span.end + 1), 0)
    keep_ends = transform(spans, lambda span: span.first + 1)

    def concat_clean_segments(tokens: Column) -> Column:
        def slice_tokens(start: Column, end: Column) -> Column:
            return F.slice(tokens, start + 1, coalesce(end, size(tokens)) - start)

        return array_join(flatten(zip_with(keep_starts, keep_ends, slice_tokens)), "")

    # Bind the tokens to a lambda variable so that the text is split once, not once per span.
    return substr(transform(array(tokens), concat_clean_segments)[0], lit(2))
