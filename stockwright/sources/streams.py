"""Read extract tables as Structured Streaming file sources."""

import math

from pyspark.sql import DataFrame, SparkSession

from stockwright.sources.extract import read_table, get_table_path
from stockwright.sources.schemas import SCHEMAS, check_schema
from stockwright.sources.tables import Table
from stockwright.sources.workspace import glob_paths

# Target rows per replay file, so that each micro-batch can be read in parallel.
ROWS_PER_TASK = 50_000


def read_table_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema.

    If the directory already contains files, their schema is validated first.
    """
    if glob_paths(spark, f"{source_dir}/*.parquet"):
        check_schema(table, spark.read.parquet(source_dir).schema)
    return _read_parquet_stream(spark, source_dir, table, files_per_batch)


def replay(
    spark: SparkSession, data_dir: str, table: str, output_dir: str, batches: int
) -> DataFrame:
    """Stream an entire extract table in roughly ``batches`` micro-batches to backfill a job.

    A table with enough files is read in place. Otherwise it is first split into files under
    ``output_dir``. The split runs only once, so a restarted job sees the same files.
    """
    df = read_table(spark, data_dir, table)
    source_dir = get_table_path(data_dir, table)
    num_files = len(df.inputFiles())
    replay_table = Table(spark, output_dir, f"replayed/{table}")
    if num_files < max(batches, 2) and not replay_table.exists():
        rows_per_batch = df.count() / batches
        num_tasks = min(
            1 + rows_per_batch // ROWS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        rows_per_file = math.ceil(rows_per_batch / num_tasks)
        replay_table.publish_files(
            df.write.format("parquet").option("maxRecordsPerFile", rows_per_file)
        )
    if replay_table.exists():
        source_dir = replay_table.current()[0].path
        num_files = len(glob_paths(spark, f"{source_dir}/*.parquet"))
    return _read_parquet_stream(
        spark, source_dir, table, max(1, round(num_files / batches))
    )


def _read_parquet_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)
