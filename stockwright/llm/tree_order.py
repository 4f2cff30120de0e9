"""Depth-first ordering of a forest of any depth and breadth, without collecting a tree in one task.

An Euler tour enters and exits every node once. Each event points to its predecessor, and pointer
jumping computes prefix sums over that linked list in a logarithmic number of passes. No two events
share a predecessor, so the join keys are not skewed. Pointers between nearby events are resolved
within tasks first, which completes nearly all trees if their nodes are numbered consecutively.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stockwright.operators.joins import union_by_name
from stockwright.operators.ordered import in_order, lag
from stockwright.sources.workspace import stage

EVENTS_PER_BLOCK = 4096


def depth_first_order(forest: DataFrame) -> DataFrame:
    """Return the preorder ``position`` and ``depth`` of each ``node``, both 0 at its tree's root.

    ``forest`` has non-negative integer columns ``node`` and ``parent`` (null for a root).
    A node precedes its descendants, and siblings are ordered by node id.
    """
    events = _build_euler_tour_events(forest)
    partitioned = events.repartition(expr(f"event DIV {EVENTS_PER_BLOCK}"))
    locally_resolved = partitioned.sortWithinPartitions("event").mapInArrow(
        _pointer_jump_within_batches, events.schema
    )
    resolved, pending = [], stage(locally_resolved)
    while True:
        resolved.append(pending.filter("back IS NULL"))
        pending = pending.filter("back IS NOT NULL")
        if pending.filter("event % 2 = 0").isEmpty():
            break
        predecessors = union_by_name([*resolved, pending]).selectExpr(
            "event AS back", "back AS further", "entered AS more", "descent AS deeper"
        )
        pending = stage(
            pending.join(predecessors, "back").selectExpr(
                "event",
                "further AS back",
                "entered + more AS entered",
                "descent + deeper AS descent",
            )
        )
    entry_events = union_by_name(resolved).filter("event % 2 = 0")
    return entry_events.selectExpr(
        "event DIV 2 AS node", "entered - 1 AS position", "descent - 1 AS depth"
    )


def _pointer_jump_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Follow ``back`` pointers in event-sorted batches until they are null or leave the batch."""
    for batch in batches:
        event_ids, predecessors, entry_counts, depth_deltas = (
            np.array(c.fill_null(-1)) for c in batch.columns
        )
        while len(source_indices := np.flatnonzero(np.isin(predecessors, event_ids))):
            target_indices = np.searchsorted(event_ids, predecessors[source_indices])
            entry_counts[source_indices] += entry_counts[target_indices]
            depth_deltas[source_indices] += depth_deltas[target_indices]
            predecessors[source_indices] = predecessors[target_indices]
        columns = [
            event_ids,
            pa.array(predecessors, mask=predecessors < 0),
            entry_counts,
            depth_deltas,
        ]
        yield pa.record_batch(columns, names=batch.schema.names)


def _build_euler_tour_events(forest: DataFrame) -> DataFrame:
    """Build entry (2n) and exit (2n + 1) events for each node n; ``back`` is the previous event."""
    children = forest.filter("parent IS NOT NULL").select("node", "parent")
    siblings = in_order(children, ["parent"], ["node"], elder=lag("node"))
    entry_events = union_by_name(
        [siblings, forest.filter("parent IS NULL").select("node")]
    ).selectExpr(
        "2 * node AS event",
        "coalesce(2 * elder + 1, 2 * parent) AS back",
        "1L AS entered",
        "1L AS descent",
    )
    exit_events = (
        union_by_name(
            [
                forest.select("node"),
                children.selectExpr("parent AS node", "node AS child"),
            ]
        )
        .groupBy("node")
        .agg(F.max("child").alias("youngest"))
        .selectExpr(
            "2 * node + 1 AS event",
            "coalesce(2 * youngest + 1, 2 * node) AS back",
            "0L AS entered",
            "-1L AS descent",
        )
    )
    return entry_events.unionByName(exit_events)
