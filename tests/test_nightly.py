"""Test the nightly pipeline and the CLI."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from stockwright.catalog import all_queries
from stockwright.cli import main
from stockwright.plans.forecast import demand_forecast_incremental
from stockwright.plans.nightly import run_nightly
from stockwright.sources import handover
from stockwright.sources.erp import ERP_MONTH_LABELS, ERP_TABLES
from stockwright.sources.extract import get_table_path
from stockwright.sources.schemas import SchemaError
from stockwright.sources.tables import Table
from tests.builders import (
    AS_OF,
    make_arrow_table,
    balance,
    assign_reservation_ids,
    on,
    reservation,
)
from tests.comparison import assert_matches_sql, to_tuples
from tests.messy import generate_messy_tables

NIGHTLY_TABLES = ["demand_forecast", "daily_balance"]
RESERVATIONS = assign_reservation_ids([reservation("A", 5, 0, AS_OF)])
DAYS = [balance("A", -1), balance("A", 0, 10), balance("A", 1, 0, 5), balance("A", 3)]


def count_published_versions(spark, output_dir):
    return [len(Table(spark, output_dir, name).versions()) for name in NIGHTLY_TABLES]


def test_restart_runs_only_incomplete_job(spark, extract_of, output_dir):
    invalid_dir = extract_of(
        reservations=RESERVATIONS, daily_balance=[*DAYS, balance("A", 0, 11)]
    )
    with pytest.raises(PySparkException, match="Conflicting"):
        run_nightly(spark, invalid_dir, output_dir, AS_OF)
    assert count_published_versions(spark, output_dir) == [1, 0]

    valid_dir = extract_of(reservations=RESERVATIONS, daily_balance=DAYS)
    expected = [("daily_balance", "P1", 4, 25, 1), ("demand_forecast", "P1", 1, 0, 0)]
    assert (
        sorted(to_tuples(run_nightly(spark, valid_dir, output_dir, AS_OF))) == expected
    )
    assert count_published_versions(spark, output_dir) == [1, 1]

    run_nightly(spark, valid_dir, output_dir, on(1))
    assert (
        sorted(to_tuples(run_nightly(spark, valid_dir, output_dir, AS_OF))) == expected
    )
    assert count_published_versions(spark, output_dir) == [2, 2]


def count_exported_rows(output_dir):
    """Return the row count at each table's fixed export path, read without Spark."""
    return [
        pq.read_table(f"{output_dir}/current/{name}").num_rows
        for name in NIGHTLY_TABLES
    ]


def test_restart_completes_failed_rerun(spark, extract_of, empty_dir, output_dir):
    initial_dir = extract_of(reservations=RESERVATIONS, daily_balance=DAYS)
    run_nightly(spark, initial_dir, output_dir, AS_OF)
    run_nightly(spark, empty_dir, output_dir, AS_OF)
    assert count_exported_rows(output_dir) == [1, 4]

    invalid_dir = extract_of(daily_balance=[*DAYS, balance("A", 0, 11)])
    with pytest.raises(SystemExit, match="Conflicting"):
        main(
            [
                "nightly",
                "--data",
                invalid_dir,
                "--output",
                output_dir,
                f"--as-of={AS_OF}",
                "--rerun",
            ]
        )
    assert count_exported_rows(output_dir) == [0, 4]

    run_nightly(spark, extract_of(daily_balance=DAYS[:2]), output_dir, AS_OF)
    assert count_exported_rows(output_dir) == [0, 2] and count_published_versions(
        spark, output_dir
    ) == [2, 2]


def test_failed_swap_preserves_existing_files(spark, output_dir, monkeypatch):
    def fail_on_incoming_move(spark, source, target, original_move=handover.move):
        if "_incoming" in source:
            raise OSError("lost the connection")
        original_move(spark, source, target)

    publish_dir = handover.PublishDirectory(spark, output_dir, "numbers")
    publish_dir.replace(spark.range(3).write, "old")
    monkeypatch.setattr(handover, "move", fail_on_incoming_move)
    with pytest.raises(OSError, match="lost"):
        publish_dir.replace(spark.range(5).write, "new")
    assert publish_dir.holds("old") and pq.read_table(publish_dir.path).num_rows == 3


def test_nightly_does_not_reuse_forecast_from_another_job(
    spark, extract_of, output_dir
):
    data_dir = extract_of(**generate_messy_tables(seed=1) | {"daily_balance": DAYS})
    demand_forecast_incremental(spark, data_dir, output_dir=output_dir)
    assert_matches_sql(
        run_nightly(spark, data_dir, output_dir, AS_OF), data_dir, "planning_run"
    )
    stored_df = Table(spark, output_dir, "demand_forecast").read()
    assert_matches_sql(stored_df.drop("loaded_at"), data_dir, "forecast_months")


def test_nightly_run_with_erp_layout(spark, tmp_path, output_dir):
    def write_erp_table(table, rows, **column_overrides):
        erp_name, column_mapping = ERP_TABLES[table]
        arrow_table = make_arrow_table(table, rows).select(list(column_mapping))
        pq.write_table(
            arrow_table.rename_columns(column_mapping | column_overrides),
            get_table_path(str(tmp_path), erp_name),
        )

    for table in ERP_TABLES:
        write_erp_table(table, RESERVATIONS if table == "reservations" else [])
    write_erp_table("daily_balance", DAYS, material="z_END", end_balance="MATERIAL")
    command = [
        "nightly",
        f"--data={tmp_path}",
        f"--output={output_dir}",
        f"--as-of={AS_OF}",
    ]
    with pytest.raises(SystemExit, match="LOB: MATERIAL is decimal"):
        main([*command, "--erp-layout"])
    assert not Path(output_dir).exists()

    write_erp_table("daily_balance", DAYS)
    main([*command, "--erp-layout"])
    forecast = pq.read_table(f"{output_dir}/current/DEMAND_FORECAST")
    key_columns = ["LOCATION", "MATERIAL", "DEMAND_TYPE"]
    assert forecast.column_names == [
        *key_columns,
        *ERP_MONTH_LABELS.values(),
        "TIMESTAMP",
    ]
    balances = pq.read_table(f"{output_dir}/current/LOB").sort_by("z_DATE")
    assert (
        balances["z_END"].to_pylist() == [-1, 10, 15, None]
        and balances.num_columns == 10
    )


def test_schema_error_prevents_all_writes(spark, extract_of, output_dir):
    data_dir = extract_of(reservations=RESERVATIONS)
    invalid_table = make_arrow_table("daily_balance", DAYS).drop_columns("forecasted")
    pq.write_table(invalid_table, get_table_path(data_dir, "daily_balance"))
    with pytest.raises(SchemaError, match="daily_balance: forecasted is missing"):
        run_nightly(spark, data_dir, output_dir, AS_OF)
    assert not Path(output_dir).exists()


def test_cli_subcommands(spark, extract_of, output_dir, capsys):
    data_dir = extract_of(reservations=RESERVATIONS, daily_balance=DAYS)
    path_args = ["--data", data_dir, "--output", output_dir]
    main(["nightly", *path_args, "--as-of", "2024-01-15"])
    assert count_published_versions(spark, output_dir) == [1, 1]
    main(["run", "running_balance", *path_args, "--as-of", "2024-01-16"])
    assert to_tuples(Table(spark, output_dir, "running_balance").read()) == [
        ("P1", "A", on(1), 5)
    ]
    capsys.readouterr()
    main(["backfill", "2024-02-29", *path_args])
    assert "2024-02-29" in capsys.readouterr().out
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())


def test_cli_exits_with_concise_error_on_invalid_input(spark, extract_of):
    data_dir = extract_of(daily_balance=[*DAYS, balance("A", 0, 11)])
    with pytest.raises(SystemExit, match="location P1, material A on 2024-01-15"):
        main(["run", "line_of_balance", "--data", data_dir, "--as-of", "2024-01-15"])
