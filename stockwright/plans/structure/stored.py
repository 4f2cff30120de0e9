"""Publish the cleaned product structure once for reuse by all jobs that traverse it."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions import alias_columns
from stockwright.operators.joins import lookup_join
from stockwright.operators.structure import DerivedStructure, ProductStructure
from stockwright.sources.extract import read_table
from stockwright.sources.tables import Table

STRUCTURE_TABLE = "product_structure"


def publish_structure(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Publish the bill of materials with cycles removed and a ``parent_level`` on each link.

    Links and levels are stored in one table, so readers always get both from the same run.
    """
    structure = open_structure(spark, data_dir, structure_dir=None)
    parent_levels = structure.levels().selectExpr(
        "material AS parent", "level AS parent_level"
    )
    links_with_levels = lookup_join(structure.links(), parent_levels, ["parent"])
    return Table(spark, output_dir, STRUCTURE_TABLE).publish(links_with_levels)


class StoredStructure:
    """A ``ProductStructure`` backed by the latest version published in a directory."""

    def __init__(self, spark: SparkSession, structure_dir: str):
        self._rows = Table(spark, structure_dir, STRUCTURE_TABLE).read()

    def links(self) -> DataFrame:
        return self._rows.drop("parent_level")

    def levels(self) -> DataFrame:
        unpivot_expr = (
            "stack(2, parent, parent_level, true, component, parent_level + 1, false)"
        )
        return (
            self._rows.selectExpr(
                f"{unpivot_expr} AS (material, level, has_components)"
            )
            .groupBy("material")
            .agg(
                *alias_columns(level="max(level)", has_components="any(has_components)")
            )
        )


def open_structure(
    spark: SparkSession, data_dir: str, structure_dir: str | None
) -> ProductStructure:
    """Load the structure from ``structure_dir`` if given, or derive it from ``bom_links``."""
    if structure_dir:
        return StoredStructure(spark, structure_dir)
    return DerivedStructure(read_table(spark, data_dir, "bom_links"))
