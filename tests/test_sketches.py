"""Test sketch-based estimates against exact results."""

from stockwright.plans import demand
from stockwright.plans.demand.sketches import MAX_ITEMS_TRACKED, find_frequent_materials
from stockwright.statements import load_statement
from tests.comparison import run_sql, to_tuples


def test_distinct_counts_are_within_five_percent(spark, messy_dir, large_sample_dir):
    exact_counts_sql = f"""
        SELECT ['location_bucket', 'location', 'bucket', 'all'][grouping(o.location, bucket) + 1],
               o.location, bucket, count(*), count(DISTINCT nullif(o.material, '')),
               count(DISTINCT coalesce(nullif(production_order, ''), planned_order))
        FROM ({load_statement("open_reservations")}) o JOIN reservations USING (reservation_id)
        WHERE bucket IS NOT NULL
        GROUP BY CUBE (o.location, bucket)
    """
    for data_dir in (messy_dir, large_sample_dir):
        exact = {
            row[:3]: row[3:] for row in to_tuples(run_sql(data_dir, exact_counts_sql))
        }
        approx = {
            row[:3]: row[3:]
            for row in to_tuples(demand.approx_demand_breadth(spark, data_dir))
        }
        assert approx.keys() == exact.keys()
        for group, (line_count, *distinct_counts) in exact.items():
            assert approx[group][0] == line_count
            for estimate, count in zip(approx[group][1:], distinct_counts):
                assert abs(estimate - count) <= max(2, 0.05 * count)


def test_percentile_rank_error_is_within_half_a_percent(
    spark, messy_dir, large_sample_dir
):
    sorted_lead_times_sql = """
        SELECT mode, date_trunc('month', shipped)::DATE, list_sort(list(shipped - ordered))
        FROM delivery_items
        JOIN (SELECT delivery_id, min(shipped_date) AS shipped FROM deliveries GROUP BY ALL)
            USING (delivery_id)
        JOIN (SELECT order_id, min(order_date) AS ordered, min(ship_mode) AS mode
              FROM sales_orders GROUP BY ALL) USING (order_id)
        WHERE shipped - ordered IS NOT NULL
        GROUP BY ALL
    """
    for data_dir in (messy_dir, large_sample_dir):
        exact = {
            row[:2]: row[2]
            for row in to_tuples(run_sql(data_dir, sorted_lead_times_sql))
        }
        approx = to_tuples(demand.approx_lead_time_percentiles(spark, data_dir))
        assert len(approx) == len(exact)
        for mode, month, row_count, *estimates in approx:
            assert row_count == len(exact[mode, month])
            for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
                ranks = [
                    position
                    for position, days in enumerate(exact[mode, month], 1)
                    if days == estimate
                ]
                assert (
                    min(abs(rank - quantile * row_count) for rank in ranks)
                    <= 0.005 * row_count + 1
                )


def assert_frequent_materials(approx: list[tuple], exact: list[tuple]) -> None:
    estimates = {row[:2]: row[2:] for row in approx}
    assert estimates.keys() <= {row[:2] for row in exact}
    for location, material, line_count, location_line_count in exact:
        if (location, material) in estimates:
            estimate, total = estimates[location, material]
            assert total == location_line_count and line_count >= 0.005 * total
            assert abs(estimate - line_count) <= 0.005 * total
        else:
            assert line_count < 0.01 * location_line_count


def test_frequent_materials_are_within_error_bounds(spark, messy_dir, large_sample_dir):
    exact_counts_sql = """
        SELECT location, material, count(*), sum(count(*)) OVER (PARTITION BY location)::BIGINT
        FROM reservations WHERE location IS NOT NULL AND material <> ''
        GROUP BY location, material
    """
    for data_dir in (messy_dir, large_sample_dir):
        approx = to_tuples(demand.approx_busy_materials(spark, data_dir))
        assert_frequent_materials(
            approx, to_tuples(run_sql(data_dir, exact_counts_sql))
        )


def test_frequent_materials_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 50 * MAX_ITEMS_TRACKED
    material_expr = "CASE WHEN id % 100 < 30 THEN id % 100 WHEN id % 250 = 49 THEN -1 ELSE id + 100 END"
    lines_df = spark.range(num_rows).selectExpr(
        "'P1' AS location", f"string({material_expr}) AS material"
    )
    exact_df = (
        lines_df.groupBy("location", "material").count().selectExpr("*", str(num_rows))
    )
    assert_frequent_materials(
        to_tuples(find_frequent_materials(lines_df)), to_tuples(exact_df)
    )
