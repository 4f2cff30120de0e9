"""Test sequence packing against a linear-scan first fit and by round-tripping documents."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from stockwright.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    first_fit,
    pack_chunks,
)
from stockwright.llm.queries import END_ID, PACKING_VOCABULARY, packed_pieces
from stockwright.llm.tokenizing import ID_TYPE, Encoder, tokenizer_file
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
from tests.llm.test_token_counts import reference_token_ids

PAD_ID = 70_000


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file(PACKING_VOCABULARY), word_by_word=True)


def check_contiguous_packing(chunks: list, capacity: int) -> dict[int, int]:
    token_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert max(token_counts.values()) <= capacity
    return token_counts


@pytest.mark.parametrize("items", [0, 1, 2, 3, 64, 500])
def test_first_fit_matches_linear_scan(items):
    sizes = random.Random(items).choices(range(1, 21), k=items)
    bin_loads, expected = [0] * items, []
    for size in sizes:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        expected.append([bin_index, bin_loads[bin_index]])
        bin_loads[bin_index] += size
    assert first_fit(sizes, 20).tolist() == expected


def test_first_fit_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="fits no sequence"):
        first_fit([21], 20)


def test_packs_longest_chunks_first_and_breaks_ties_by_id(spark):
    rows = [(1, 0, 3), (2, 0, 6), (3, 0, 4), (4, 0, 6), (5, 0, 1)]
    chunks = make_df(spark, rows, doc_id="int64", start="int64", length="int64")
    packed_df = pack_chunks(with_clashing_columns(chunks), capacity=10).orderBy(
        "doc_id"
    )
    assert to_tuples(packed_df.select("sequence_id", "offset")) == [
        (1, 6),
        (0, 0),
        (0, 6),
        (1, 0),
        (1, 9),
    ]


def test_documents_round_trip_through_packed_sequences(spark, spread_out, encoder):
    rows = [(n, generate_text(n, n)) for n in range(60)] + [
        (70, "a " * 47),
        (71, "a " * 48),
        *EDGE_CASE_DOCS,
    ]
    rows.append((72, generate_text(72, 5000)))
    chunks = tokenize_and_chunk(
        with_clashing_columns(documents(spark, rows)), encoder, END_ID, 48
    )
    packed_df = pack_chunks(chunks, 48, group_size=20)
    assert to_multiset(packed_df) == to_multiset(
        pack_chunks(chunks.repartition(7), 48, group_size=20)
    )
    placements = packed_df.collect()
    token_counts = check_contiguous_packing(placements, 48)
    sequences = {}
    for row in assemble_sequences(packed_df, PAD_ID, 48).collect():
        sequences[row.sequence_id] = ids = np.frombuffer(row.ids, ID_TYPE).tolist()
        assert row.n_tokens == token_counts[row.sequence_id]
        padding = 0 if row.n_tokens.bit_count() == 1 else 48 - row.n_tokens
        assert ids[row.n_tokens :] == [PAD_ID] * padding
    actual = [
        (p.doc_id, p.doc_tokens, p.start + i, sequences[p.sequence_id][p.offset + i])
        for p in placements
        for i in range(p.length)
    ]
    encoded = reference_token_ids(PACKING_VOCABULARY, [text for _, text in rows])
    expected = [
        (doc_id, len(ids) + 1, i, token)
        for (doc_id, _), ids in zip(rows, encoded)
        for i, token in enumerate([*ids, END_ID])
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_packs_group_of_duplicate_rows_in_batches(spark):
    chunks = make_df(
        spark, [(1, 0, 3)] * 300, doc_id="int64", start="int64", length="int64"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "60"}):
        placements = pack_chunks(chunks, capacity=10, group_size=20).collect()
    assert list(check_contiguous_packing(placements, 10).values()) == [9] * 100


def test_handles_empty_input(spark, encoder):
    packed_df = pack_chunks(tokenize_and_chunk(documents(spark, []), encoder, END_ID))
    assert assemble_sequences(packed_df, PAD_ID).isEmpty()


def test_packs_sample_documents_with_low_padding_overhead(spark, sample_dir):
    doc_ids, texts = zip(*read_table_rows(sample_dir, "documents", "doc_id", "text"))
    encoded = {
        n: [*ids, END_ID]
        for n, ids in zip(doc_ids, reference_token_ids(PACKING_VOCABULARY, texts))
    }
    chunks = packed_pieces(spark, sample_dir).collect()
    for chunk in chunks:
        ids = encoded[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    token_counts = check_contiguous_packing(chunks, 4096)
    assert (
        sum(map(len, encoded.values()))
        == sum(token_counts.values())
        > 0.99 * 4096 * len(token_counts)
    )
