"""Stress tests on product structures far denser, longer and deeper than real ones."""

import random

from stockwright.operators import reach
from stockwright.plans import structure
from stockwright.plans.structure.shape import compute_bom_positions
from tests.builders import balance, make_rows
from tests.comparison import assert_matches_sql, to_multiset, to_tuples


def links(edges) -> list[dict]:
    return make_rows(
        "bom_links", *((str(parent), str(component), 1) for parent, component in edges)
    )


def test_random_graphs_match_reference_sql(spark, extract_of):
    rng = random.Random(5)
    edges = [
        (f"{graph_id}-{rng.randrange(25)}", f"{graph_id}-{rng.randrange(25)}")
        for graph_id in range(40)
        for _ in range(20 + graph_id)
    ]
    data_dir = extract_of(bom_links=links(edges))
    assert_matches_sql(structure.bom_cycles(spark, data_dir), data_dir, "bom_cycles")
    assert_matches_sql(structure.bom_levels(spark, data_dir), data_dir, "bom_levels")


def test_hub_handling_preserves_counts(spark, extract_of, monkeypatch):
    monkeypatch.setattr(reach, "MIN_HUB_PAIRS", 1)
    rng = random.Random(9)
    edges = [sorted(rng.sample(range(70), 2)) for _ in range(130)]
    shortage_balances = [
        balance(str(material), day, opening=rng.randrange(3), need=1, location=location)
        for location in ("P1", "P2")
        for material in rng.sample(range(70), 40)
        for day in range(3)
    ]
    data_dir = extract_of(bom_links=links(edges), daily_balance=shortage_balances)
    assert_matches_sql(structure.bom_levels(spark, data_dir), data_dir, "bom_levels")
    assert_matches_sql(
        structure.shortage_where_used(spark, data_dir), data_dir, "shortage_where_used"
    )


def test_shared_assembly_avoids_parent_component_cross_product(spark):
    degree = 50_000
    edges_expr = "stack(2, concat('top', id), 'hub', 'hub', concat('low', id))"
    links_df = spark.range(degree).selectExpr(f"{edges_expr} AS (parent, component)")
    actual = to_multiset(compute_bom_positions(links_df).drop("material"))
    assert actual == {(0, 2, 1): degree, (1, 1, degree): 1, (2, 0, degree): degree}


def test_material_linking_two_cycles_is_excluded_from_both(spark, extract_of):
    template_edges = ["ab", "ba", "bx", "xc", "cd", "dc"]
    edges = [
        (f"{parent}{i}", f"{component}{i}")
        for i in range(30)
        for parent, component in template_edges
    ]
    cycles_df = structure.bom_cycles(spark, extract_of(bom_links=links(edges)))
    actual = to_multiset(
        cycles_df.selectExpr("left(material, 1)", "left(cycle_group, 1)", "group_size")
    )
    assert actual == {
        ("a", "a", 2): 30,
        ("b", "a", 2): 30,
        ("c", "c", 2): 30,
        ("d", "c", 2): 30,
    }


def test_detects_long_cycle(spark, extract_of):
    edges = [(i, (i + 1) % 1000) for i in range(1000)]
    cycles_df = structure.bom_cycles(spark, extract_of(bom_links=links(edges)))
    assert to_multiset(cycles_df.drop("material")) == {("0", 1000): 1000}


def test_bom_levels_handles_deep_dag_with_millions_of_paths(spark, extract_of):
    edges = [(f"{a}{n}", f"{b}{n + 1}") for n in range(25) for a in "lr" for b in "lr"]
    levels_df = structure.bom_levels(spark, extract_of(bom_links=links(edges)))
    expected = [
        (f"{side}{n}", n, 25 - n, 2 if n else 1) for n in range(26) for side in "lr"
    ]
    assert to_multiset(levels_df) == to_multiset(expected)


def test_successor_demand_handles_long_chains_and_cycles(spark, extract_of):
    successors = {f"M{i}": f"M{i + 1}" for i in range(128)}
    successors |= {
        "self": "self",
        "a": "b",
        "b": "c",
        "c": "a",
        "tail": "a",
        "blank": "",
    }
    sites = [
        {"location": "P1", "material": old, "successor_material": new}
        for old, new in successors.items()
    ]
    sites.append({"location": "P2", "material": "M0", "successor_material": "M1"})
    result_df = structure.successor_demand(spark, extract_of(material_sites=sites))
    assert {row[:2]: row[2:4] for row in to_tuples(result_df)} == {
        **{("P1", f"M{i}"): ("M128", 128 - i) for i in range(128)},
        **{
            ("P1", material): (None, None)
            for material in ("self", "a", "b", "c", "tail")
        },
        ("P2", "M0"): ("M1", 1),
    }
