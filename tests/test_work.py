"""Tests that job I/O and shuffle volume scale with the changed data rather than table size."""

import re
from dataclasses import replace

import pytest

from stockwright.clock import now
from stockwright.functions.keys import DEMAND_KEY
from stockwright.operators.forecast import build_forecast, with_load_timestamp
from stockwright.operators.joins import union_by_name
from stockwright.plans import drilldown
from stockwright.plans.forecast.incremental import update_forecast
from stockwright.plans.structure.shape import compute_bom_positions
from stockwright.plans.supply import multilevel_netting
from stockwright.sources.extract import read_extract
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.tables import KeyedTable
from stockwright.sources.workspace import stage
from stockwright.streaming.balance import BalanceStream
from stockwright.streaming.forecast import ForecastStream
from stockwright.streaming.production import ProductionStream
from stockwright.streaming.reschedules import RescheduleStream
from tests.builders import AS_OF
from tests.comparison import to_multiset, get_physical_plan
from tests.conftest import settings
from tests.test_streaming import JOB_ARG_FACTORIES
from tests.work import counted_rows

UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


@pytest.fixture(scope="module")
def extract(spark, large_sample_dir):
    return read_extract(spark, large_sample_dir, *SCHEMAS)


@pytest.mark.parametrize(
    "job_type", [BalanceStream, ForecastStream, ProductionStream, RescheduleStream]
)
def test_small_batch_reads_far_fewer_rows_than_large_batch(
    spark, extract, tmp_path, job_type
):
    job = job_type(spark, str(tmp_path), *JOB_ARG_FACTORIES[job_type](extract))
    job.initialise()
    input_dfs = [getattr(extract, table) for table in job.inputs]
    with counted_rows(spark, tmp_path) as large_metrics:
        job.apply(union_by_name(input_dfs), "large")
    small_batch_df = stage(union_by_name(df.limit(2) for df in input_dfs))
    with counted_rows(spark, tmp_path) as small_metrics:
        job.apply(small_batch_df, "small")
    assert small_metrics["read"] < 0.05 * large_metrics["read"]


def test_incremental_update_shuffles_far_less_than_rebuild(spark, extract, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "forecast", DEMAND_KEY)
    with counted_rows(spark, tmp_path) as rebuild_metrics:
        table.publish(with_load_timestamp(build_forecast(extract, AS_OF), now()))
    changes_df = stage(extract.reservation_changes.limit(50))
    typical_items_df = extract.sales_items.filter("material > 'M000000100'")
    new_deliveries_df = stage(
        extract.delivery_items.join(
            typical_items_df, ["order_id", "item_no"], "semi"
        ).limit(20)
    )
    all_deliveries_df = union_by_name([extract.delivery_items, new_deliveries_df])
    updated_extract = replace(
        extract, reservation_changes=changes_df, delivery_items=all_deliveries_df
    )
    with counted_rows(spark, tmp_path) as update_metrics:
        update_forecast(table, updated_extract, new_deliveries_df, AS_OF, now())
    assert update_metrics["shuffled"] < 0.1 * rebuild_metrics["shuffled"]
    assert update_metrics["read"] < 2 * rebuild_metrics["read"]


@pytest.mark.parametrize("hubs", [12, 100])
def test_multiple_shared_assemblies_avoid_cross_product(spark, tmp_path, hubs):
    degree = 300
    hub_expr = f"concat('hub', id % {hubs})"
    edges_expr = (
        f"stack(2, concat('top', id), {hub_expr}, {hub_expr}, concat('low', id))"
    )
    links_df = spark.range(hubs * degree).selectExpr(
        f"{edges_expr} AS (parent, component)"
    )
    with counted_rows(spark, tmp_path) as metrics:
        actual = to_multiset(compute_bom_positions(links_df).drop("material"))
    assert actual == {
        (0, 2, 1): hubs * degree,
        (1, 1, degree): hubs,
        (2, 0, degree): hubs * degree,
    }
    assert (
        metrics["written"] < 6 * links_df.count()
        and metrics["shuffled"] < 40 * links_df.count()
    )


def test_nested_shared_assemblies_avoid_cross_product(spark, tmp_path):
    hubs = 100
    degree = 40
    hub_expr = "concat('hub', id % 100)"
    stack_args = f"concat('top', id), {hub_expr}, {hub_expr}, concat('own', id), 'core', concat('low', id)"
    links_df = union_by_name(
        [
            spark.range(hubs * degree).selectExpr(
                f"stack(3, {stack_args}) AS (parent, component)"
            ),
            spark.range(hubs).selectExpr(
                f"{hub_expr} AS parent", "'core' AS component"
            ),
        ]
    )
    with counted_rows(spark, tmp_path) as metrics:
        actual = to_multiset(compute_bom_positions(links_df).drop("material"))
    num_roots = hubs * degree
    assert actual == {
        (0, 3, 1): num_roots,
        (1, 2, degree): hubs,
        (2, 0, degree): num_roots,
        (2, 1, num_roots): 1,
        (3, 0, num_roots): num_roots,
    }
    assert (
        metrics["written"] < 6 * links_df.count()
        and metrics["shuffled"] < 40 * links_df.count()
    )


def test_monthly_drilldowns_scan_once_and_push_down_date_filter(spark, sample_dir):
    for query in (
        drilldown.production_demand_current,
        drilldown.production_demand_future,
    ):
        assert get_physical_plan(query(spark, sample_dir)).count("FileScan") == 1
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_physical_plan(drilldown.sales_demand_current(spark, sample_dir))
    assert "LessThan(schedule_date,2024-02-01)" in plan


def test_multilevel_netting_prunes_partitions_in_every_scan(spark, messy_dir):
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_physical_plan(multilevel_netting(spark, messy_dir))
    assert (
        len(re.findall(r"PartitionFilters: \[isnull\(turn", plan))
        == plan.count("FileScan")
        > 0
    )
