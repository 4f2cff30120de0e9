"""Nightly run: publish the forecast and balance for one planning date, with control totals."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF, now, today
from stockwright.functions import alias_columns
from stockwright.functions.horizon import MONTH_COLUMNS, day
from stockwright.functions.quantities import total
from stockwright.operators.balance import roll_forward
from stockwright.operators.forecast import build_forecast, with_load_timestamp
from stockwright.plans.balance.publish import BALANCE_TABLE
from stockwright.plans.forecast.publish import FORECAST_TABLE
from stockwright.sources.erp import (
    ERP_MONTH_LABELS,
    erp_balance,
    erp_forecast,
    read_erp,
)
from stockwright.sources.extract import (
    DEMAND_TABLES,
    Extract,
    read_extract,
    get_table_path,
)
from stockwright.sources.handover import PublishDirectory
from stockwright.sources.tables import Table
from stockwright.sources.workspace import new_shared_path, glob_paths, touch

INPUT_TABLES = (*DEMAND_TABLES, "daily_balance")
# Subdirectory from which downstream systems read the latest run's tables.
CURRENT = "current"
# Maps each table to its ERP table name and the function that applies the ERP column names.
ERP_OUTPUTS = {
    FORECAST_TABLE: ("DEMAND_FORECAST", erp_forecast),
    BALANCE_TABLE: ("LOB", erp_balance),
}
_LABEL_PREFIX = "nightly-"


class NightlyRun:
    """A run for one planning date, either resuming the date's latest run or starting a new one.

    Writes are labelled with the run number, so publishing a table also marks its job as complete
    in the same step, and writes from other runs or jobs are never mistaken for this run's.
    """

    def __init__(
        self,
        extract: Extract,
        output_dir: str,
        as_of: date,
        rerun: bool = False,
        erp_layout: bool = False,
    ):
        self.extract = extract
        self.output_dir = output_dir
        self.as_of = as_of
        self.spark = extract.reservations.sparkSession
        self.erp_layout = erp_layout
        marker_prefix = f"{output_dir}/nightly_runs/{as_of}/run-"
        run_number = len(glob_paths(self.spark, f"{marker_prefix}*"))
        if rerun or not run_number:
            run_number += 1
            touch(self.spark, f"{marker_prefix}{run_number}")
        self.label = f"{_LABEL_PREFIX}{run_number}-{as_of}"

    def forecast(self) -> DataFrame:
        """Return this run's stored forecast, computing and publishing it first if needed."""
        return self._publish(
            FORECAST_TABLE,
            lambda: with_load_timestamp(
                build_forecast(self.extract, self.as_of), now()
            ),
        )

    def balance(self) -> DataFrame:
        """Return this run's stored balance, computing and publishing it first if needed."""
        return self._publish(
            BALANCE_TABLE, lambda: roll_forward(self.extract.daily_balance, self.as_of)
        )

    def _publish(self, table_name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        table = Table(self.spark, self.output_dir, table_name)
        published_df = table.publish_once(self.label, build_df)
        run_labels = [
            version.label
            for version in table.versions()
            if version.label.startswith(_LABEL_PREFIX)
        ]
        if run_labels[-1] != self.label:
            return published_df
        table_name, rename_columns = (
            ERP_OUTPUTS[table_name] if self.erp_layout else (table_name, lambda df: df)
        )
        publish_dir = PublishDirectory(
            self.spark, f"{self.output_dir}/{CURRENT}", table_name
        )
        if not publish_dir.holds(self.label):
            publish_dir.replace(
                rename_columns(published_df).write.format("parquet"), self.label
            )
        return self.spark.read.parquet(publish_dir.path).toDF(*published_df.columns)


def compute_control_totals(
    forecast: DataFrame, daily_balance: DataFrame, as_of: date
) -> DataFrame:
    """Return the row count, planned quantity and unresolved row count per table and location.

    An unresolved row is a projected day with a null end balance.
    """

    def aggregate_by_location(
        table_name: str, df: DataFrame, qty_expr: str, is_unresolved: str
    ) -> DataFrame:
        aggregates = alias_columns(
            row_count="count(*)",
            total_qty=total(qty_expr),
            unresolved_rows=f"count_if({is_unresolved})",
        )
        return (
            df.groupBy("location")
            .agg(*aggregates)
            .selectExpr(f"'{table_name}' AS table_name", "*")
        )

    is_projected = f"balance_date >= {day(as_of)}"
    forecast_totals = aggregate_by_location(
        FORECAST_TABLE, forecast, " + ".join(MONTH_COLUMNS), is_unresolved="false"
    )
    balance_totals = aggregate_by_location(
        BALANCE_TABLE,
        daily_balance,
        f"IF({is_projected}, end_balance, NULL)",
        is_unresolved=f"{is_projected} AND end_balance IS NULL",
    )
    return forecast_totals.unionByName(balance_totals)


def compute_column_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row count, null count and sum per location for each computed ERP output column."""

    def aggregate_by_column(table_name: str, columns: list[str]) -> DataFrame:
        erp_name, _ = ERP_OUTPUTS[table_name]
        stack_args = ", ".join(f"'{column}', `{column}`" for column in columns)
        return (
            spark.read.parquet(f"{output_dir}/{CURRENT}/{erp_name}")
            .selectExpr(
                "LOCATION AS location",
                f"stack({len(columns)}, {stack_args}) AS (column_name, qty)",
            )
            .groupBy("column_name", "location")
            .agg(
                *alias_columns(
                    row_count="count(*)",
                    null_count="count_if(qty IS NULL)",
                    total_qty=total("qty"),
                )
            )
            .selectExpr(f"'{erp_name}' AS table_name", "*")
        )

    forecast_totals = aggregate_by_column(
        FORECAST_TABLE, list(ERP_MONTH_LABELS.values())
    )
    return forecast_totals.unionByName(
        aggregate_by_column(BALANCE_TABLE, ["z_START", "z_END"])
    )


def publish_nightly_tables(
    extract: Extract,
    output_dir: str,
    as_of: date,
    rerun: bool = False,
    erp_layout: bool = False,
) -> DataFrame:
    """Publish the forecast and balance from ``extract`` and return the output's control totals."""
    nightly_run = NightlyRun(extract, output_dir, as_of, rerun, erp_layout)
    return compute_control_totals(nightly_run.forecast(), nightly_run.balance(), as_of)


def run_nightly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date | None = None,
    rerun: bool = False,
    erp_layout: bool = False,
) -> DataFrame:
    """Publish the forecast and balance for ``as_of`` (default: today) and return control totals.

    All inputs are validated before anything is written. A restart resumes the date's latest run
    and skips completed steps, whereas ``rerun`` starts a new run that replaces both tables.
    Downstream systems read them as plain Parquet from ``<output_dir>/current/<table>``. With
    ``erp_layout``, the inputs and those two copies use the ERP table and column names.
    """
    if erp_layout:
        extract = read_erp(
            lambda name: spark.read.parquet(get_table_path(data_dir, name)),
            exact_types=True,
        )
    else:
        extract = read_extract(spark, data_dir, *INPUT_TABLES)
    return publish_nightly_tables(
        extract, output_dir, as_of or today(spark), rerun, erp_layout
    )


def planning_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a nightly run that is interrupted after the forecast and then restarted.

    The restart publishes only the balance, and its totals match those of an uninterrupted run.
    """
    output_dir = output_dir or new_shared_path(spark)
    NightlyRun(
        read_extract(spark, data_dir, *INPUT_TABLES), output_dir, as_of
    ).forecast()
    return run_nightly(spark, data_dir, output_dir, as_of)
