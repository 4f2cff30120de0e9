"""Tests for input readers, table storage and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from stockwright.session import run_concurrently
from stockwright.sources import tables
from stockwright.sources.extract import read_table, get_table_path
from stockwright.sources.schemas import SchemaError
from stockwright.sources.streams import read_table_stream
from stockwright.sources.tables import KeyedTable, AppendOnlyTable, Table
from stockwright.sources.workspace import scratch_space, get_shared_dir, stage
from tests.comparison import to_multiset, to_tuples


def test_schema_error_reports_missing_and_mistyped_columns(spark, tmp_path):
    arrow_table = pa.table({"order_id": ["1"], "item_no": ["10"]})
    pq.write_table(arrow_table, get_table_path(str(tmp_path), "sales_item_status"))
    with pytest.raises(
        SchemaError, match="item_no is string, not int; status is missing"
    ):
        read_table(spark, str(tmp_path), "sales_item_status")
    with pytest.raises(SchemaError, match="status is missing"):
        read_table_stream(spark, str(tmp_path), "sales_item_status")


def test_columns_are_matched_by_name_and_extras_dropped(spark, tmp_path):
    item_no = pa.array([10], "int32")
    columns = {"STATUS": ["A"], "note": ["x"], "item_no": item_no, "order_id": ["1"]}
    pq.write_table(
        pa.table(columns), get_table_path(str(tmp_path), "sales_item_status")
    )
    assert to_tuples(read_table(spark, str(tmp_path), "sales_item_status")) == [
        ("1", 10, "A")
    ]


def test_table_can_be_republished_from_its_current_version(spark, output_dir):
    table = Table(spark, output_dir, "numbers")
    previous_df = table.publish(spark.range(2))
    table.publish(table.read().selectExpr("id + 10 AS id"))
    assert sorted(to_tuples(Table(spark, output_dir, "numbers").read())) == [
        (10,),
        (11,),
    ]
    assert sorted(to_tuples(previous_df)) == [(0,), (1,)]
    assert table.superseded() == [table.versions()[0].path]


def test_read_ignores_uncommitted_writes(spark, output_dir):
    table = Table(spark, output_dir, "numbers")
    table.publish(spark.range(1))
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id")
        )
    table.publish_once("cut-off", lambda: spark.range(5))
    (Path(table.versions()[-1].path) / "_SUCCESS").unlink()
    assert to_tuples(table.read()) == [(0,)]
    table.publish_once("cut-off", lambda: spark.range(3))
    assert table.read().count() == 3


def test_append_is_idempotent_per_label(spark, output_dir):
    table = AppendOnlyTable(spark, output_dir, "log")
    table.append(spark.range(1), "batch-1")
    assert to_tuples(table.append(spark.range(5), "batch-1")) == [(0,)]
    table.append(spark.range(1), "batch-10")
    assert to_multiset(table.read()) == {(0,): 2}


def test_reading_before_any_write_fails(spark, output_dir):
    with pytest.raises(FileNotFoundError):
        Table(spark, output_dir, "nothing").read()


@pytest.mark.parametrize("max_increments", [50, 1])
def test_replace_upserts_and_deletes_by_key(
    spark, output_dir, monkeypatch, max_increments
):
    monkeypatch.setattr(tables, "MAX_INCREMENTS", max_increments)

    def make_df(values):
        return spark.sql(
            f"SELECT string(key) AS key, value FROM VALUES {values} AS t(key, value)"
        )

    def open_table():
        return KeyedTable(spark, output_dir, "keyed", ["key"])

    open_table().publish(
        make_df("('a', 1), ('a', 2), ('b', 3), (NULL, 4), ('kept', 5), ('kept', 5)")
    )
    open_table().replace(
        make_df("('a', 6), (NULL, 7), ('c', 8)"), cleared=make_df("('b', 0), ('a', 0)")
    )
    assert to_multiset(open_table().read()) == {
        ("a", 6): 1,
        (None, 7): 1,
        ("c", 8): 1,
        ("kept", 5): 2,
    }
    open_table().replace(
        make_df("('b', 9), ('b', 9)"),
        cleared=make_df("(NULL, 0), ('c', 0)"),
        label="last",
    )
    open_table().replace(make_df("('b', 0)"), label="last")
    reader = Table(spark, output_dir, "keyed")
    assert to_multiset(reader.read()) == {("a", 6): 1, ("b", 9): 2, ("kept", 5): 2}
    assert len(open_table().current()) == (3 if max_increments == 50 else 2)


def test_stage_writes_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(shared_dir in path for path in stage(spark.range(3)).inputFiles())


def test_scratch_space_removes_only_data_staged_in_its_scope(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    outer_df = stage(spark.range(3))
    with scratch_space(spark):
        staged_dfs = [
            stage(outer_df),
            *run_concurrently(spark, lambda: stage(outer_df)),
        ]
        published_df = Table(spark, None, "numbers").publish(staged_dfs[0])
        assert all(map(exists_on_disk, staged_dfs))
    assert (
        exists_on_disk(outer_df)
        and exists_on_disk(published_df)
        and not any(map(exists_on_disk, staged_dfs))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_falls_back_to_warehouse_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/w/"}
    )
    assert get_shared_dir(session) == "file:/w/work"
