"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stockwright.llm.components import find_connected_components
from stockwright.llm.queries import near_duplicates
from stockwright.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    find_near_duplicate_groups,
)
from stockwright.sources.workspace import stage
from tests.comparison import to_multiset, to_tuples
from tests.conftest import settings
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    make_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.work import counted_rows

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1)) if words else []
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints: set[int]) -> dict[int, frozenset[int]]:
    groups = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if ((left ^ right) & UINT64_MASK).bit_count() <= 4 and right not in groups[
            left
        ]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups({value for _, value in fingerprints})
    return [
        (
            doc_id,
            value,
            min(
                (m for m, v in fingerprints if v in groups[value] and m is not None),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def make_near_duplicates() -> list[tuple]:
    words = generate_text(1, 400).split()
    edited_rows = [
        (n, " ".join([*words[:n], "EDIT", *words[n + n % 9 :]])) for n in range(10, 70)
    ]
    return (
        edited_rows
        + [(100 + n, generate_text(n % 20 + 2, 50)) for n in range(30)]
        + EDGE_CASE_DOCS
    )


@pytest.mark.parametrize("radius", range(5))
def test_all_bit_flips_within_radius_have_a_disjoint_mask(radius):
    flips = np.array(
        [sum(bits) for bits in combinations([1 << n for n in range(64)], radius)], "u8"
    )
    masks = np.array(covering_masks(radius)).view(np.uint64)
    assert np.any([flips & mask == 0 for mask in masks], axis=0).all()
    assert np.bitwise_count(masks).min() >= 32


def test_fingerprints_match_reference():
    texts = (
        [text for _, text in EDGE_CASE_DOCS]
        + [generate_text(n, n) for n in range(9)]
        + ["a " * 140_000]
    )
    for text in texts:
        assert fingerprint(
            (text or "").encode()
        ) & UINT64_MASK == reference_fingerprint(text)


def test_skewed_buckets_preserve_connected_components(spark, spread_out):
    rng = random.Random(5)
    centres = [0, -1, rng.getrandbits(63)]
    fingerprints = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(24), rng.randint(2, 8)))
        for _ in range(600)
    }
    nodes = make_df(spark, [(value,) for value in fingerprints], fingerprint="int64")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        roots = find_connected_components(link_fingerprints(nodes, 4, block_size=3))
    expected = [
        (value, min(group)) for value, group in reference_groups(fingerprints).items()
    ]
    assert to_multiset(roots) == to_multiset(
        [(value, root) for value, root in expected if value != root]
    )


def test_finds_connected_components_of_large_chain_and_star_graphs(spark):
    chain = random.Random(6).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(5000, leaf) for leaf in range(1000, 3000)]
    roots = dict(
        to_tuples(
            find_connected_components(make_df(spark, edges, high="int64", low="int64"))
        )
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )


def test_groups_match_brute_force(spark):
    groups = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, make_near_duplicates()))
    )
    actual = [
        (row.doc_id, row.fingerprint & UINT64_MASK, row.component_id)
        for row in groups.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        reference_components(make_near_duplicates())
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = make_near_duplicates()
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    groups = reference_groups({reference_fingerprint(text) for _, text in rows})
    expected = {
        (component_id, groups[value])
        for _, value, component_id in reference_components(rows)
    }
    actual = [
        (row.doc_id, groups[reference_fingerprint(row.text)])
        for row in deduplicated_df.collect()
    ]
    assert deduplicated_df.columns == docs.columns and to_multiset(
        actual
    ) == to_multiset(list(expected))
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_single_duplicate_row_does_not_shuffle_unique_rows(spark, tmp_path):
    rows = [(n, generate_text(n, 30)) for n in [*range(200), 0]]
    deduplicated_df = drop_near_duplicates(stage(documents(spark, rows)))
    with counted_rows(spark, tmp_path) as row_counts:
        assert to_multiset(deduplicated_df) == to_multiset(rows[:-1])
    assert row_counts["shuffled"] <= 2


def test_sample_document_groups_match_reference(spark, sample_dir):
    expected = reference_components(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
    assert to_multiset(near_duplicates(spark, sample_dir)) == to_multiset(expected_hex)
