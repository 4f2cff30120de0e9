"""Versioned result tables with atomic, non-destructive writes.

Every write goes to a new numbered subdirectory and is committed by Spark's ``_SUCCESS`` marker.
An interrupted job therefore leaves either the old or the new version, and a job can read the
table it is overwriting. An optional label, such as a planning date or batch ID, serves as an
idempotency key so that a restarted job can skip the write. Concurrent writers to a table are not
supported. Nothing is deleted here: ``Table.superseded`` lists the directories to clean up.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from stockwright.functions import alias_columns
from stockwright.operators.joins import filter_by_key_range, lookup_join, union_by_name
from stockwright.sources.clustering import SLOT_COLUMN, WRITE_OPTIONS, cluster_by_key
from stockwright.sources.workspace import new_shared_path, glob_paths

log = logging.getLogger(__name__)

# Write kinds: full snapshot, appended rows, and upserts or deletes by key.
FULL, APPEND, PATCH = "full", "append", "patch"

# Compact into a full snapshot after this many appends or patches, to keep reads cheap.
MAX_INCREMENTS = 50


class Version(NamedTuple):
    """Metadata for one committed write."""

    number: int
    kind: str
    label: str
    path: str


class Table:
    """A stored table. Without an ``output_dir`` it lives under ``spark.checkpoint.dir``.

    With ``cluster_by``, its files are laid out so that ``read`` can pick out a few of those keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = f"{output_dir or new_shared_path(spark)}/{name}"
        self.cluster_by = cluster_by
        self._schemas: dict[str, StructType] = {}

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        committed = []
        for marker in glob_paths(self.spark, f"{self.folder}/[0-9]*_*_*/_SUCCESS"):
            dir_name = marker.split("/")[-2]
            number, kind, _attempt, *label = dir_name.split("_", 3)
            committed.append(
                Version(int(number), kind, "".join(label), f"{self.folder}/{dir_name}")
            )
        return sorted(committed)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def last_labelled(self) -> Version | None:
        """Return the latest labelled version, if any."""
        return next(
            (version for version in self.versions()[::-1] if version.label), None
        )

    def last_label(self) -> str | None:
        """Return the most recently committed label, if any."""
        return version.label if (version := self.last_labelled()) else None

    def superseded(self) -> list[str]:
        """Return the paths of versions before the latest full snapshot, which new readers ignore."""
        versions = self.versions()
        return [version.path for version in versions[: _find_last_full_index(versions)]]

    def current(self) -> list[Version]:
        """Return the latest full snapshot and all later versions."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return versions[_find_last_full_index(versions) :]

    def read(self, slots: str = "true") -> DataFrame:
        """Read the table's current state. Later writes do not affect the returned DataFrame.

        Pass ``slots`` from ``clustering.build_slot_predicate`` to skip most rows for other keys.
        """
        versions = self.current()
        base_versions = [version for version in versions if version.kind != PATCH]
        patch_versions = [version for version in versions if version.kind == PATCH]
        base = self._scan(base_versions, slots) if base_versions else None
        return (
            _apply_patches(base, self._scan(patch_versions, slots))
            if patch_versions
            else base
        )

    def publish(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``df``, even if it is empty, and return the written rows."""
        return self._write(df, FULL, label, self.versions())

    def publish_once(self, label: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return the rows published under ``label``, calling ``build_df`` only if it is new."""
        return self._write_once(build_df, FULL, label)

    def publish_files(self, writer: DataFrameWriter) -> str:
        """Overwrite the table with files in the writer's format and return their directory."""
        return self._save(writer, FULL, "", self.versions()).path

    def _write_once(
        self, build_df: Callable[[], DataFrame], kind: str, label: str
    ) -> DataFrame:
        versions = self.versions()
        if existing := [
            version for version in versions if label and version.label == label
        ]:
            log.info("Keeping %s, which is already written", existing[-1].path)
            return self._scan(existing[-1:])
        # Compacting before the write, not after, keeps the latest label out of ``superseded``.
        if (
            kind != FULL
            and len(versions) - _find_last_full_index(versions) > MAX_INCREMENTS
        ):
            self.publish(self.read())
            versions = self.versions()
        return self._write(build_df(), kind, label, versions)

    def _write(
        self, df: DataFrame, kind: str, label: str, prior_versions: list[Version]
    ) -> DataFrame:
        options = WRITE_OPTIONS if self.cluster_by else {}
        df = cluster_by_key(df, self.cluster_by) if self.cluster_by else df
        version = self._save(
            df.write.format("parquet").options(**options), kind, label, prior_versions
        )
        self._schemas[version.path] = df.schema
        return self._scan([version])

    def _save(
        self,
        writer: DataFrameWriter,
        kind: str,
        label: str,
        prior_versions: list[Version],
    ) -> Version:
        number = prior_versions[-1].number + 1 if prior_versions else 1
        dir_name = "_".join(
            filter(None, [f"{number:08d}", kind, uuid4().hex[:8], label])
        )
        path = f"{self.folder}/{dir_name}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        log.info("Wrote %s", path)
        return Version(number, kind, label, path)

    def _scan(self, versions: list[Version], slots: str = "true") -> DataFrame:
        paths = [version.path for version in versions]
        df = self.spark.read.load(paths, "parquet", self._schemas.get(paths[-1]))
        return df.filter(slots).drop(SLOT_COLUMN) if SLOT_COLUMN in df.columns else df


class AppendOnlyTable(Table):
    """An append-only table. An append is skipped if its label is already committed."""

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` and return the written rows."""
        return self._write_once(lambda: df, APPEND, label)

    def append_unseen(
        self, df: DataFrame, id_column: str, label: str = ""
    ) -> DataFrame:
        """Append rows whose ID is not yet in the table. ``df`` must have one row per ID."""
        if self.exists():
            df = lookup_join(
                df, filter_by_key_range(self.read(), df, id_column), [id_column], "anti"
            )
        return self.append(df, label)


class KeyedTable(Table):
    """A merge-on-read table that supports upserts and deletes by key without a full rewrite.

    A key may have multiple rows, and key comparison is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        key: Sequence[str],
        cluster_by: Sequence[str] = (),
    ):
        super().__init__(spark, output_dir, name, cluster_by)
        self.key = list(key)

    def replace(
        self, df: DataFrame, cleared: DataFrame | None = None, label: str = ""
    ) -> DataFrame:
        """Replace all stored rows whose key is in ``df`` or ``cleared`` with the rows of ``df``.

        Returns the written rows. The patch is skipped if its label is already committed.
        """
        parts = [df.selectExpr("*", "true AS _present")]
        if cleared is not None:
            parts.append(cleared.selectExpr(*self.key, "false AS _present"))
        # Store the key columns in the patch's metadata so that readers need not supply them.
        patch = union_by_name(parts).withMetadata("_present", {"key": self.key})
        return (
            self._write_once(lambda: patch, PATCH, label)
            .filter("_present")
            .drop("_present")
        )


def _apply_patches(base: DataFrame | None, patches: DataFrame) -> DataFrame:
    """Merge ``patches`` into ``base``, keeping the rows of the latest version of each key."""
    key_columns = patches.schema["_present"].metadata["key"]
    version_expr = (
        "int(substring_index(substring_index(_metadata.file_path, '/', -2), '_', 1))"
    )
    patches = patches.selectExpr("*", f"{version_expr} AS _version")
    latest_versions = patches.groupBy(key_columns).agg(
        *alias_columns(_version="max(_version)")
    )
    upserts = lookup_join(
        patches.filter("_present"),
        latest_versions,
        [*key_columns, "_version"],
        "semi",
        nulls_match=True,
    )
    upserts = upserts.drop("_present", "_version")
    if base is None:
        return upserts
    return upserts.unionByName(
        lookup_join(base, latest_versions, key_columns, "anti", nulls_match=True)
    )


def _find_last_full_index(versions: list[Version]) -> int:
    return max(
        (index for index, version in enumerate(versions) if version.kind == FULL),
        default=0,
    )
