"""Cycle detection in a directed graph using only joins and aggregations.

A graph is a DataFrame of edges from ``parent`` to ``component``. The transitive closure is never
computed, so a single cycle can span any fraction of the graph.
"""

from pyspark.sql import DataFrame

from stockwright.functions import alias_columns
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.sources.workspace import stage

# Iterations per Spark action before the result is materialized and checked for convergence.
STEPS_PER_PASS = 6
# Layers trimmed from the root and leaf ends of the graph before cycle detection.
TRIM_LAYERS = 4


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``material`` to the ``leader`` of its strongly connected component (SCC).

    Every SCC with two or more members is returned in full. Singletons may or may not appear.

    Each material is labeled with its minimum ancestor and minimum descendant in hash order. If
    the two labels are equal, that node is the leader of its SCC. Members of an SCC always share
    both labels, so edges whose endpoints differ are dropped and the search repeats on the rest.
    """
    sccs = [edges.selectExpr("parent AS material", "parent AS leader").filter("false")]
    edges = edges.filter("parent <> component").selectExpr("parent", "component")
    while not (edges := stage(_trim_outer_links(edges))).isEmpty():
        labels = _propagate_min_labels(edges)
        sccs.append(
            labels.filter("above = below").selectExpr("material", "above AS leader")
        )
        unresolved = labels.filter("above <> below")
        parent_labels = unresolved.withColumnRenamed("material", "parent")
        component_labels = unresolved.withColumnRenamed("material", "component")
        labeled_edges = lookup_join(edges, parent_labels, ["parent"], "inner")
        edges = lookup_join(
            labeled_edges, component_labels, ["component", "above", "below"], "semi"
        )
        edges = stage(edges.selectExpr("parent", "component"))
        if edges.isEmpty():
            break
    return union_by_name(sccs)


def _trim_outer_links(edges: DataFrame) -> DataFrame:
    """Drop edges near the roots or leaves of the graph, which is nearly all of them."""

    def find_path_endpoints(src: str, dst: str) -> DataFrame:
        """Return the ``dst`` endpoints of paths with ``TRIM_LAYERS`` edges, aliased as ``src``."""
        endpoints = edges.selectExpr(f"{dst} AS {src}").distinct()
        for _ in range(TRIM_LAYERS - 1):
            endpoints = (
                lookup_join(edges, endpoints, [src], "inner")
                .selectExpr(f"{dst} AS {src}")
                .distinct()
            )
        return endpoints

    root_trimmed = lookup_join(
        edges, find_path_endpoints("parent", "component"), ["parent"], "semi"
    )
    return lookup_join(
        root_trimmed, find_path_endpoints("component", "parent"), ["component"], "semi"
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Find each material's min ancestor (``above``) and descendant (``below``), including itself.

    Labels propagate along edges in both directions at once. Each material also reads from the
    node its label points to (pointer jumping), which speeds up convergence on long cycles.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, parent, component, false, component, parent)"
        " AS (downwards, material, listener)"
    )
    labels = (
        bidirectional_edges.selectExpr(
            "downwards", "explode(array(material, listener)) AS material"
        )
        .distinct()
        .selectExpr("*", "struct(xxhash64(material) AS rank, material) AS mark")
    )
    while True:
        shortcut_edges = labels.selectExpr(
            "downwards",
            "material AS listener",
            "explode(array(material, mark.material)) AS source",
        )
        all_edges = union_by_name(
            [
                bidirectional_edges,
                shortcut_edges.withColumnRenamed("source", "material"),
            ]
        )
        for _ in range(STEPS_PER_PASS):
            labels = (
                lookup_join(all_edges, labels, ["downwards", "material"], "inner")
                .groupBy("downwards", "listener")
                .agg(
                    *alias_columns(
                        mark="min(mark)",
                        old_mark="min(IF(material = listener, mark, NULL))",
                    )
                )
                .selectExpr(
                    "downwards",
                    "listener AS material",
                    "mark",
                    "mark < old_mark AS moved",
                )
            )
        labels = stage(labels)
        if labels.filter("moved").isEmpty():
            return labels.groupBy("material").agg(
                *alias_columns(
                    above="min(IF(downwards, mark.material, NULL))",
                    below="min(IF(downwards, NULL, mark.material))",
                )
            )
