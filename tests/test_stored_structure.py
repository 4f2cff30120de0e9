"""Tests that jobs give the same results from a published product structure and raw BOM links."""

import pytest

from stockwright.cli import main
from stockwright.plans import structure, supply
from stockwright.plans.structure.stored import StoredStructure
from stockwright.sources.tables import Table
from tests.builders import make_rows
from tests.comparison import assert_matches_sql, to_multiset


@pytest.fixture(scope="module")
def structure_dir(spark, messy_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("structure"))
    structure.publish_structure(spark, messy_dir, path)
    return path


@pytest.mark.parametrize("query", [structure.bom_levels, structure.shortage_where_used])
def test_reports_match_reference_sql(spark, messy_dir, structure_dir, query):
    assert_matches_sql(
        query(spark, messy_dir, structure_dir=structure_dir), messy_dir, query.__name__
    )


def test_material_plan_is_unchanged_by_stored_structure(
    spark, messy_dir, structure_dir
):
    plan_df = supply.time_phased_material_plan(
        spark, messy_dir, structure_dir=structure_dir
    )
    assert (
        to_multiset(plan_df)
        == to_multiset(supply.time_phased_material_plan(spark, messy_dir))
        != {}
    )


def test_cli_publishes_and_reuses_structure(spark, extract_of, empty_dir, output_dir):
    # A reaches C both directly and through B; C and D form a cycle.
    valid_links = [("A", "B", 1), ("A", "B", 2), ("A", "C", 1), ("B", "C", 4)]
    invalid_links = [("C", "D", 1), ("D", "C", 1), ("B", None, 1), ("B", "E", 0)]
    data_dir = extract_of(
        bom_links=make_rows("bom_links", *valid_links, *invalid_links)
    )
    main(["structure", "--data", data_dir, "--output", output_dir])
    stored = StoredStructure(spark, output_dir)
    assert to_multiset(stored.links()) == to_multiset(
        [("A", "B", 3), ("A", "C", 1), ("B", "C", 4)]
    )
    assert to_multiset(stored.levels()) == to_multiset(
        [("A", 0, True), ("B", 1, True), ("C", 2, False)]
    )

    dir_args = ["--data", empty_dir, "--structure", output_dir, "--output", output_dir]
    main(["run", "bom_levels", *dir_args])
    levels_df = Table(spark, output_dir, "bom_levels").read()
    assert to_multiset(levels_df) == to_multiset(
        [("A", 0, 2, 1), ("B", 1, 1, 1), ("C", 2, 0, 1)]
    )


def test_missing_structure_raises_file_not_found(spark, messy_dir, output_dir):
    with pytest.raises(FileNotFoundError, match="product_structure"):
        structure.bom_levels(spark, messy_dir, output_dir)
