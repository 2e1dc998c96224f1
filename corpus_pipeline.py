"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the columns of ``documents``. Every stage processes long texts without
truncation, accepts extra columns of any name, and returns no rows for empty input.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from hooplake.llm.decontamination import decontaminate
from hooplake.llm.execution import stage
from hooplake.llm.language_id import drop_rejected, train_dictionaries
from hooplake.llm.line_dedup import drop_boilerplate_lines
from hooplake.llm.near_duplicates import drop_near_duplicates
from hooplake.llm.packing import assemble_sequences, pack_mixture
from hooplake.session import build_session


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language dictionaries on labelled documents and drop documents with no clear match.

    Null texts and texts with no letters are also dropped. Unlabelled documents are classified like
    any other; if no document is labelled, the result is empty. Duplicate rows are all kept or all
    dropped.
    """
    return drop_rejected(docs, train_dictionaries(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and drop documents that are left empty.

    Null and blank texts are also dropped. Documents without a source keep all their lines. Exact
    copies and duplicate rows count as one page, so a heavily duplicated text passes through to the
    next stage, which deduplicates it. ``n_chars`` is recomputed.
    """
    cleaned = drop_boilerplate_lines(
        docs, host_column="source", with_counts=False, count_copies=False
    )
    non_blank = cleaned.filter(col("text").rlike(r"\S"))
    return non_blank.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    The smallest id in each group is kept. Rows with a null id are dropped, and rows that share an
    id are reduced to one. Null and blank texts never match other documents and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into mixed-source 2048-token sequences, returned as segments with token ids.

    Every row is packed regardless of id or source; a null or empty text yields only the end token.
    """
    return pack_mixture(docs, "word_bpe_49k.json", end_id=1)


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous = None
    for name, transform in STAGES:
        staged = stage(transform(spark, docs, sf_dir), name)
        if previous:
            previous.release()
        docs, previous = staged.rows, staged
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
