"""Publish output at a stable path for downstream consumers that do not use this library."""

from uuid import uuid4

from pyspark.sql import DataFrameWriter, SparkSession

from stockwright.sources.workspace import new_shared_path, glob_paths, move, touch


class PublishDirectory:
    """A directory at ``<parent>/<name>`` containing the output of exactly one committed write.

    New files are staged and then swapped in with two renames, so readers see either the old or
    the new files, never a mix. This requires a file system with atomic renames, and the path is
    briefly missing between the two. Replaced files are archived under ``<parent>/_retired``.
    """

    def __init__(self, spark: SparkSession, parent: str | None, name: str):
        self.spark, self.name = spark, name
        self.parent = parent or new_shared_path(spark)
        self.path = f"{self.parent}/{name}"

    def holds(self, label: str) -> bool:
        """Return whether the current files were written with this label."""
        return bool(glob_paths(self.spark, f"{self.path}/_LABEL_{label}"))

    def replace(self, writer: DataFrameWriter, label: str = "") -> None:
        """Replace the current files with the writer's output, even if it is empty."""
        attempt_subdir = f"{self.name}/{uuid4().hex}"
        staging_path = f"{self.parent}/_incoming/{attempt_subdir}"
        archive_path = f"{self.parent}/_retired/{attempt_subdir}"
        writer.save(staging_path)
        if label:
            touch(self.spark, f"{staging_path}/_LABEL_{label}")
        try:
            if glob_paths(self.spark, self.path):
                move(self.spark, self.path, archive_path)
            move(self.spark, staging_path, self.path)
        except BaseException:
            if glob_paths(self.spark, archive_path) and not glob_paths(
                self.spark, self.path
            ):
                move(self.spark, archive_path, self.path)
            raise
