"""Test the generic operators, including on skewed data where one key has a third of the rows."""

import pytest
from pyspark.errors import PySparkException

from stockwright.operators import ordered
from stockwright.operators.joins import (
    semi_join,
    filter_by_key_range,
    anti_join,
    lookup_join,
)
from stockwright.operators.updates import (
    clamp_negative,
    update_from_lookup,
    update_where,
)
from stockwright.plans.stock import expedite_list
from stockwright.sources.extract import read_table
from tests.comparison import to_multiset, get_physical_plan, to_tuples
from tests.conftest import settings


def make_skewed_df(spark, num_rows):
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "IF(id % 3 = 0, 500, id % 1000) AS key",
        "nullif(xxhash64(id), xxhash64(3L)) AS position",
        "id % 7 - 2 AS amount",
        "nullif(id % 2, 0) * id AS value",
    )


def test_in_order_splits_hot_key_and_matches_window_functions(spark, spread_out):
    df = make_skewed_df(spark, 6000)
    window = "OVER (PARTITION BY key ORDER BY position)"
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        result_df = ordered.in_order(
            df,
            ["key"],
            ["position"],
            so_far=ordered.running_sum("amount"),
            whole=ordered.group_sum("amount"),
            before=ordered.lag("value"),
            after=ordered.lead("value"),
        )
        hot_rows_per_partition = to_multiset(
            result_df.selectExpr("key", "spark_partition_id()").filter("key = 500")
        )
    assert (
        max(hot_rows_per_partition.values()) < sum(hot_rows_per_partition.values()) / 2
    )
    assert to_multiset(result_df) == to_multiset(
        df.selectExpr(
            "*",
            f"sum(amount) {window}",
            "sum(amount) OVER (PARTITION BY key)",
            f"lag(value) {window}",
            f"lead(value) {window}",
        )
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, spread_out, how):
    df = make_skewed_df(spark, 120_000)
    counts_df = df.filter("key > 10").groupBy("key").count()
    result_df = lookup_join(df, counts_df, ["key"], how).groupBy("key").max()
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, low_threshold_conf):
        actual = to_multiset(result_df)
    assert "skew=true" in get_physical_plan(result_df)
    assert actual == to_multiset(df.join(counts_df, "key", how).groupBy("key").max())


def test_null_keys_match_only_in_null_safe_join(spark):
    left_df = spark.sql("VALUES (1), (1), (2), (NULL) AS t(key)")
    right_df = left_df.filter("NOT key <=> 2")
    assert to_multiset(semi_join(left_df, right_df, ["key"])) == {(1,): 2}
    assert to_multiset(
        lookup_join(left_df, right_df, ["key"], "semi", nulls_match=True)
    ) == {(1,): 2, (None,): 1}
    assert to_multiset(anti_join(left_df, right_df, ["key"])) == {(2,): 1, (None,): 1}


def test_key_range_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    reservations_df = read_table(spark, sample_dir, "reservations")
    batch_df = spark.range(2000, 2010).toDF("reservation_id")
    filtered_df = filter_by_key_range(reservations_df, batch_df, "reservation_id")
    filtered_df.explain("formatted")
    assert "GreaterThanOrEqual(reservation_id,2000)" in capsys.readouterr().out
    assert to_multiset(filtered_df) == to_multiset(
        reservations_df.join(batch_df, "reservation_id")
    )


def test_expedite_list_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(expedite_list(spark, sample_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = spark.sql("VALUES (true, 1, 2), (false, 3, 4), (NULL, 5, 6) AS t(hit, a, b)")
    swapped_df = update_where(df, "hit", a="b", b="a")
    assert to_tuples(swapped_df) == [(True, 2, 1), (False, 3, 4), (None, 5, 6)]


def test_update_from_lookup_handles_missing_keys_and_conflicts(spark):
    target_df = spark.sql(
        "VALUES ('agreed', 0), ('absent', 0), ('disputed', 0) AS t(key, value)"
    )
    lookup_df = spark.sql(
        "VALUES ('agreed', 1), ('agreed', 1), ('disputed', 2), ('disputed', NULL) AS t(key, value)"
    )

    def run_update(*condition, **options):
        result_df = update_from_lookup(
            target_df, lookup_df, ["key"], "value", *condition, **options
        )
        return dict(to_tuples(result_df.select("key", "value")))

    assert run_update("key <> 'disputed'") == {
        "agreed": 1,
        "absent": None,
        "disputed": 0,
    }
    assert run_update(strict=False, default="9") == {
        "agreed": 1,
        "absent": 9,
        "disputed": 9,
    }
    with pytest.raises(PySparkException, match="Conflicting values for disputed"):
        run_update()
    flagged_df = update_from_lookup(
        target_df, lookup_df, ["key"], "value", strict=False
    )
    assert to_tuples(flagged_df.filter("conflict")) == [("disputed", None, True)]


def test_clamp_negative_preserves_nulls(spark):
    df = spark.sql("VALUES (-1), (NULL), (2) AS t(qty)")
    assert to_tuples(clamp_negative(df, "qty")) == [(0,), (None,), (2,)]
