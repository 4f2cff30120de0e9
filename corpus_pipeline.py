"""Build training sequences from raw documents: filter, clean, deduplicate, decontaminate, pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus
tables. All stages except the last preserve their input columns. Every stage handles empty input,
nulls in any column and duplicate rows.

``run`` computes the sequence layout. ``publish``, called by
``spark-submit corpus_pipeline.py CORPUS OUTPUT``, writes the cleaned documents and the token ids,
and can resume an interrupted run.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from stockwright.llm.boilerplate import strip_boilerplate
from stockwright.llm.columns import unique_column_name
from stockwright.llm.decontamination import drop_leaks
from stockwright.llm.quality import keep_quality
from stockwright.llm.queries import read_corpus, sequence_layout, training_sequences
from stockwright.llm.simhash import drop_near_duplicates
from stockwright.operators.joins import union_by_name
from stockwright.session import get_spark_session
from stockwright.sources.tables import Table
from stockwright.sources.workspace import scratch_space, stage

INPUT_TABLES = ("documents", "benchmark")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return keep_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate, update ``n_chars``, and drop boilerplate-only pages."""
    removed_count_col = unique_column_name(docs, "lines_removed")
    stripped_df = strip_boilerplate(docs, host="source", count_as=removed_count_col)
    has_content = (col(removed_count_col) == 0) | col("text").rlike(r"\S")
    filtered_df = stripped_df.filter(has_content).drop(removed_count_col)
    return filtered_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4096-token sequence."""
    return sequence_layout(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def encode_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents like ``pack_sequences``, returning each sequence with its padded token ids."""
    return training_sequences(docs)


def publish(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, Table]:
    """Publish each filter stage's output and the final ``sequences``; return the tables by name.

    A stage is skipped if its table was last built from the same input files, so an interrupted
    run resumes where it stopped. After changing a stage, use a new ``output_dir``. A stage's
    intermediate results are deleted as soon as its table is written.
    """
    fingerprint = _input_fingerprint(spark, sf_dir)
    docs = read_corpus(spark, sf_dir)
    tables = {}
    for name, stage_fn in [*STAGES[:-1], ("sequences", encode_sequences)]:
        table = tables[name] = Table(spark, output_dir, name)
        if table.last_label() != fingerprint:
            with scratch_space(spark):
                table.publish(stage_fn(spark, docs, sf_dir), fingerprint)
        docs = table.read()
    return tables


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the paths, sizes and modification times of the input files."""
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    files_df = union_by_name(
        read_corpus(spark, sf_dir, table).select(metadata_cols)
        for table in INPUT_TABLES
    )
    return (
        files_df.distinct()
        .selectExpr("hex(coalesce(bit_xor(xxhash64(*)), 0))")
        .first()[0]
    )


def main() -> None:
    """Publish a corpus and print each table's row count and path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "corpus_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    for name, table in publish(
        get_spark_session(), arguments.corpus_dir, arguments.output_dir
    ).items():
        print(f"{name:26} {table.read().count():>15,} rows  {table.current()[0].path}")


if __name__ == "__main__":
    main()
