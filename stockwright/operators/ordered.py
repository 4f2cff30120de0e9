"""Skew-tolerant window functions: running sums, group sums, lag and lead.

A standard window sorts an entire group in one task. Here the rows are range-partitioned by the
group and order columns, which splits a skewed group into evenly sized partitions. The window is
evaluated per partition, and one summary row per partition carries results across the boundaries.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from stockwright.functions import alias_columns
from stockwright.sources.workspace import stage

# Unbounded frames use the same ordering as the cumulative frames so that they share one sort.
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class WindowMeasure(NamedTuple):
    """A window function evaluated per range partition, defined by four SQL templates.

    ``within`` evaluates the function over one partition and ``summary`` aggregates a partition to
    one value. ``across`` derives the contribution of the group's other partitions from their
    summaries, and ``combined`` merges it with the partition-local result.
    """

    within: str
    summary: str
    across: str
    combined: str


def running_sum(value: str) -> WindowMeasure:
    """Build a cumulative sum of a non-null value within the group, including the current row."""
    return WindowMeasure(
        within=f"sum({value}) OVER ({{part}} ORDER BY {{order}} ROWS UNBOUNDED PRECEDING)",
        summary=f"sum({value})",
        across="sum({summary}) OVER ({group} ORDER BY _part) - {summary}",
        combined="{within} + coalesce({across}, 0)",
    )


def group_sum(value: str) -> WindowMeasure:
    """Build a sum of a non-null value over all rows in the group."""
    return WindowMeasure(
        within=f"sum({value}) OVER ({{part}} ORDER BY {{order}} {_UNBOUNDED_FRAME})",
        summary=f"sum({value})",
        across=f"sum({{summary}}) OVER ({{group}} ORDER BY _part {_UNBOUNDED_FRAME}) - {{summary}}",
        combined="{within} + coalesce({across}, 0)",
    )


def lag(value: str) -> WindowMeasure:
    """Build a measure for the previous row's value, or null for the group's first row."""
    return _offset_measure(value, "lag", "max_by")


def lead(value: str) -> WindowMeasure:
    """Build a measure for the next row's value, or null for the group's last row."""
    return _offset_measure(value, "lead", "min_by")


def _offset_measure(value: str, offset_func: str, boundary_agg: str) -> WindowMeasure:
    # The struct distinguishes an adjacent row with a null value from one in another partition.
    value_struct = f"named_struct('value', {value})"
    return WindowMeasure(
        within=f"{offset_func}({value_struct}) OVER ({{part}} ORDER BY {{order}})",
        summary=f"{boundary_agg}({value_struct}, struct({{order}}))",
        across=f"{offset_func}({{summary}}) OVER ({{group}} ORDER BY _part)",
        combined="coalesce({within}, {across}).value",
    )


def assign_range_partitions(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add a ``_part`` ID that follows each group's sort order.

    ``group`` columns must not be null. ``order`` columns sort ascending with nulls first; they
    should be unique within a group, since tied rows cannot be split across partitions.
    Range boundaries are sampled, so the result is materialized to keep the IDs stable.
    """
    partitioned = rows.repartitionByRange(*group, *order)
    return stage(partitioned.selectExpr("*", "spark_partition_id() AS _part"))


def with_window_measures(
    partitioned: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add the named measures to the output of ``assign_range_partitions``.

    ``group`` and ``order`` must match those used for partitioning.
    """
    group_clause = f"PARTITION BY {', '.join(group)}"

    def build_columns(template_name: str, prefix: str) -> list[Column]:
        exprs = {
            prefix
            + name: getattr(measure, template_name).format(
                group=group_clause,
                part=f"{group_clause}, _part",
                order=", ".join(order),
                within=f"_within_{name}",
                summary=f"_summary_{name}",
                across=f"_across_{name}",
            )
            for name, measure in measures.items()
        }
        return alias_columns(**exprs)

    # Only groups that span partitions need a carry-over: at most two rows per shuffle partition.
    partition_count = alias_columns(
        _parts=f"count(*) OVER ({group_clause} ORDER BY _part {_UNBOUNDED_FRAME})"
    )
    carryovers = (
        partitioned.groupBy(*group, "_part")
        .agg(*build_columns("summary", "_summary_"))
        .select(*group, "_part", *build_columns("across", "_across_"), *partition_count)
        .filter("_parts > 1")
    )
    return (
        partitioned.select("*", *build_columns("within", "_within_"))
        .join(broadcast(carryovers), [*group, "_part"], "left")
        .select(*partitioned.columns, *build_columns("combined", ""))
    )


def in_order(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Range-partition ``rows`` and add the named window measures in one step."""
    return with_window_measures(
        assign_range_partitions(rows, group, order), group, order, **measures
    ).drop("_part")
