"""Corpus operators with their production settings, each a function of ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``embeddings``, ``pages`` and ``benchmark`` as ``<name>.parquet``.
Queries that can be expressed in SQL are followed by a constant with the DuckDB equivalent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    sha2,
    size,
    transform,
    when,
)

from hooplake.llm.decontamination import find_contamination
from hooplake.llm.execution import stage
from hooplake.llm.language_id import identify_language, train_dictionaries
from hooplake.llm.license_scan import scan_licenses
from hooplake.llm.line_dedup import drop_boilerplate_lines, html_to_lines, url_host
from hooplake.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from hooplake.llm.packing import pack_mixture
from hooplake.llm.sharding import assign_shards, text_group_key, text_size
from hooplake.llm.token_counts import count_tokens
from hooplake.llm.training_order import scan_training_order, write_training_order
from hooplake.llm.vector_search import top_k_inner_product
from hooplake.sources.storage import create_scratch_path


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, return the top 5 other vectors by quantised inner product."""

    def quantise(component):
        scaled = component.cast("double") * 256
        return when(F.abs(scaled) < math.inf, floor(scaled))

    vectors = _read_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", transform("embedding", quantise))
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return top_k_inner_product(queries, vectors, k=5, skip_own_id=True)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id,
       row_number() OVER (
           PARTITION BY q.vec_id ORDER BY list_inner_product(q.v, c.v) DESC, c.vec_id
       )::INTEGER AS rank,
       c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 5
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% and flagging the rest as ``held_out``."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = _read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    dictionaries = train_dictionaries(docs.filter(~col("held_out")))
    predictions = identify_language(docs, dictionaries)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    sizes_df = _read_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        text_group_key().alias("group"),
    )
    with stage(sizes_df, "sizes") as staged_df:
        sharded_df = assign_shards(
            staged_df, 16, col("group"), col("size"), col("doc_id")
        )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shuffled binary shards, then read them back as one row per slot."""
    path = create_scratch_path(spark, "training-order")
    docs = _read_table(spark, data_dir, "documents")
    write_training_order(docs, path, "byte_bpe_50k.json", end_id=50_256, key="epoch-0")
    stored_df = scan_training_order(spark, path)
    return stored_df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document pieces packed into 2048-token sequences with the corpus's source mixture."""
    pieces = pack_mixture(
        _read_table(spark, data_dir, "documents"), "word_bpe_49k.json", end_id=1
    )
    placement_columns = ("doc_tokens", "sequence_id", "offset", "source")
    return pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *placement_columns
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matched benchmark items by 10-gram overlap."""
    docs, benchmark = (
        _read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id, least(len(words), 10) AS n, unnest(list_transform(
        range(greatest(len(words) - 9, 1)), lambda i: array_to_string(words[i + 1:i + 10], ' ')
    )) AS run
    FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, n, unnest(range(len(words) - n + 1)) AS place, unnest(list_transform(
        range(len(words) - n + 1), lambda i: array_to_string(words[i + 1:i + n], ' '))) AS run
    FROM texts, (SELECT DISTINCT n FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT runs.id, windows.id::VARCHAR AS item, unnest(range(place, place + n)) AS word
          FROM runs JOIN windows USING (n, run))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 80% word-bigram similarity."""
    docs = _read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(words=2, percent=80)).drop(
        "text_hash"
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's text, dropping lines repeated across pages of the same host.

    Most hosts have few pages in a crawl, so a line on just three pages can count as boilerplate.
    """
    pages = _read_table(spark, data_dir, "pages").select(
        "page_id",
        url_host(col("url")).alias("host"),
        html_to_lines(col("html")).alias("text"),
    )
    return drop_boilerplate_lines(stage(pages, "pages").rows, least_pages=3)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 4096-token context."""
    counts_df = count_tokens(
        _read_table(spark, data_dir, "documents"), "piece_bpe_32k.model"
    )
    over_limit = (col("n_tokens") > 4096).alias("over_limit")
    return counts_df.select(
        "doc_id", (text_size() - 1).alias("n_bytes"), "n_tokens", over_limit
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licenses, with supporting findings and near misses."""
    scanned_df = scan_licenses(_read_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", "licenses", "findings")
