"""Working directories on storage shared by all executors."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Scratch paths registered with the innermost active ``scratch_space``, if any.
_staged_paths: ContextVar[list[str]] = ContextVar("staged")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that unset, and then works in its warehouse folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/work"


def new_shared_path(spark: SparkSession) -> str:
    """Return a new unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/stockwright/{spark.sparkContext.applicationId}/{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a ``new_shared_path`` registered for cleanup by the active ``scratch_space``, if any."""
    scratch_path = new_shared_path(spark)
    _staged_paths.get([]).append(scratch_path)
    return scratch_path


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write an intermediate result to the shared directory and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives the
    optimizer accurate size statistics, so estimation errors do not compound across iterations.
    The ``partition_by`` columns come last in the schema, and filters on them prune partitions.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark)
    rows.write.parquet(scratch_path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results staged inside the block.

    Lazy DataFrames may still depend on them, so write or collect results inside the block. Data
    staged outside any such block stays in the shared directory, as Spark's own checkpoints do.
    """
    scratch_paths: list[str] = []
    token = _staged_paths.set(scratch_paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for scratch_path in scratch_paths:
            file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_path)
            file_system.delete(hadoop_path, True)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob on any Hadoop-compatible file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target path must not already exist."""
    (file_system, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not rename {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
