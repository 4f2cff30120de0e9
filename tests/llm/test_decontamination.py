"""Test decontamination against exact SVD, a reference LCS and injected synthetic benchmark items."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from stockwright.llm.decontamination import (
    LeakCriteria,
    compute_word_overlap,
    drop_leaks,
    find_leaks,
)
from stockwright.llm.passages import (
    RARE_TERM_RATIO,
    hash_words,
    compute_idf_weights,
    hashes_to_term_ids,
)
from stockwright.llm.queries import benchmark_leaks
from stockwright.llm.svd import randomised_svd
from tests.comparison import to_multiset, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    make_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [(n, generate_text(1000 + n, 14 + n % 60)) for n in range(120)]


def benchmark(spark, rows):
    return make_df(spark, rows, item_id="int64", text="string")


def embed_passage(passage: str, seed: int) -> str:
    return f"{generate_text(seed, 40 + seed % 37)} {passage} {generate_text(-seed - 5000, 50)}"


def find_leaked_items(docs, items, criteria=LeakCriteria()) -> dict[int, list[int]]:
    rows = find_leaks(docs, items, criteria).collect()
    return {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in rows if row.leaks
    }


def test_hash_words_ignores_case_and_punctuation():
    words = hash_words(
        pa.array(["", "L’École—“FERMÉE”, 42!", "l école fermée 42", "...", "x y"])
    )
    assert words.counts.tolist() == [0, 4, 4, 0, 2]
    assert words.of_text(1).tolist() == words.of_text(2).tolist()
    assert words.passages()[0].tolist() == [1, 2, 4]


def test_idf_weights_use_document_frequency_not_term_frequency(spark):
    weights, num_docs = compute_idf_weights(
        documents(spark, [(1, "a a b"), (2, "A"), (3, None), (4, "")])
    )
    smoothing = 1 + RARE_TERM_RATIO * 4
    expected = [
        1 + np.log((4 + smoothing) / (count + smoothing)) for count in (2, 1, 0)
    ]
    assert num_docs == 4
    assert weights[
        hashes_to_term_ids(hash_words(pa.array(["a b c"])).of_text(0))
    ] == pytest.approx(expected)


def test_svd_recovers_top_singular_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(700, 5)) @ rng.normal(size=(5, 60))
    matrix += 0.01 * rng.normal(size=matrix.shape)
    rows = pa.table(
        {
            "columns": [np.arange(60, dtype=np.int32)] * 700,
            "values": list(matrix.astype("f4")),
        }
    )
    values, vectors = randomised_svd(spark.createDataFrame(rows).repartition(3), 60, 5)
    exact = np.linalg.svd(matrix, full_matrices=False)
    assert values == pytest.approx(exact.S[:5], rel=1e-3)
    assert np.abs(exact.Vh[:5] @ vectors) == pytest.approx(np.eye(5), abs=1e-2)


def test_svd_is_exact_on_sparse_rows_with_low_and_high_column_indices(spark):
    rng, width = np.random.default_rng(4), 6000
    active_cols = np.array([0, 1, 255, 256, 700, 4095, 4096, 5999], np.int32)
    columns = [rng.choice(active_cols, n % 7) for n in range(900)]
    entries = [rng.normal(size=len(row)).astype("f4") for row in columns]
    matrix = np.array(
        [np.bincount(*row, width)[active_cols] for row in zip(columns, entries)]
    )
    rows = spark.createDataFrame(pa.table({"columns": columns, "values": entries}))
    values, vectors = randomised_svd(rows.repartition(3), width, len(active_cols))
    exact = np.linalg.svd(matrix, full_matrices=False)
    assert values == pytest.approx(exact.S, rel=1e-4)
    assert np.abs(exact.Vh @ vectors[active_cols]) == pytest.approx(
        np.eye(len(active_cols)), abs=1e-3
    )


def test_latent_space_is_fitted_on_all_passages_of_all_documents(spark, monkeypatch):
    def spy_svd(*args, **kwargs):
        svd_results.append(randomised_svd(*args, **kwargs))
        return svd_results[-1]

    rng = random.Random(5)
    svd_results = []
    vocabulary = [f"w{n}" for n in range(12)]
    texts = [
        " ".join(rng.choices([*vocabulary, "other"], k=n % 70)) for n in range(2000)
    ]
    docs = documents(spark, list(enumerate(texts)))
    item = " ".join(vocabulary)
    monkeypatch.setattr("stockwright.llm.latent_index.randomised_svd", spy_svd)
    find_leaks(docs, benchmark(spark, [(1, item)]))

    words, (weights, _) = hash_words(pa.array([item, *texts])), compute_idf_weights(
        docs
    )
    text_indices, starts = words.passages()
    terms = hashes_to_term_ids(words.rows(starts))
    item_terms = hashes_to_term_ids(words.of_text(0))
    matrix = (terms[:, :, None] == item_terms).sum(axis=1) * weights[item_terms]
    matrix /= np.linalg.norm(weights[terms], axis=1)[:, None]
    matrix[text_indices > 0] *= (len(item) / sum(map(len, texts))) ** 0.5
    [(values, _)] = svd_results
    assert values[: len(item_terms)] == pytest.approx(
        np.linalg.svdvals(matrix), rel=1e-4
    )


def test_word_overlap_matches_reference_lcs():
    rng = np.random.default_rng(2)
    passages = rng.integers(1, 5, (50, 9))
    windows = rng.integers(0, 5, (50, 14))
    overlaps, run_lengths = compute_word_overlap(
        passages, passages.astype("f4"), windows
    )
    for passage, window, overlap, run_length in zip(
        passages, windows, overlaps, run_lengths
    ):
        lcs = np.zeros((10, 15))
        suffix_lengths = np.zeros((10, 15))
        for (i, left), (j, right) in product(enumerate(passage), enumerate(window)):
            diagonal = lcs[i, j] + left * (left == right)
            lcs[i + 1, j + 1] = max(lcs[i, j + 1], lcs[i + 1, j], diagonal)
            suffix_lengths[i + 1, j + 1] = (suffix_lengths[i, j] + 1) * (left == right)
        assert (overlap, run_length) == (
            pytest.approx(lcs[-1, -1] / passage.sum()),
            suffix_lengths.max(),
        )


@pytest.mark.parametrize("rank", [LeakCriteria().rank, 64])
def test_copy_and_paraphrase_recall_against_brute_force(spark, rank):
    def paraphrase(text: str) -> str:
        words = text.split()
        return " ".join(
            "put otherwise" if i % 6 == 3 else word for i, word in enumerate(words)
        )

    rows = [
        (n, embed_passage(text.upper().replace(" ", ", "), n))
        for n, text in BENCHMARK_ITEMS
    ]
    rows += [
        (200 + n, embed_passage(paraphrase(text), 200 + n))
        for n, text in BENCHMARK_ITEMS
    ]
    rows += [(n, generate_text(n, 300)) for n in range(400, 500)]
    docs = documents(spark, rows)
    items = benchmark(spark, BENCHMARK_ITEMS)
    actual = find_leaked_items(docs, items, LeakCriteria(rank=rank))
    paraphrased_df = docs.filter("doc_id BETWEEN 200 AND 259")
    brute_force = find_leaked_items(
        paraphrased_df, items, LeakCriteria(min_cosine=-np.inf, rank=1)
    )
    assert all(actual[n] == [n] for n, _ in BENCHMARK_ITEMS)
    assert all(
        item_ids == [doc_id % 200] and doc_id < 400
        for doc_id, item_ids in actual.items()
    )
    assert len(actual.keys() & brute_force.keys()) >= 0.95 * len(brute_force) > 50


def test_recall_at_thresholds_against_brute_force(spark, record_property):
    rng = random.Random(3)
    item_rows = [
        (n, generate_text(2000 + n, 32 + n % 40), f"answer{n} " * (1 + n % 10))
        for n in range(150)
    ]

    def sample_excerpt(text: str, length: int) -> str:
        start = rng.randint(0, len(text.split()) - length)
        return " ".join(text.split()[start : start + length])

    def paraphrase(text: str, num_retained: int) -> str:
        retained_indices = rng.sample(range(32), num_retained)
        return " ".join(
            text.split()[i] if i in retained_indices else "other" for i in range(32)
        )

    injected = {
        "runs": [
            sample_excerpt(text, length)
            for length in range(13, 17)
            for _, text, _ in item_rows
        ],
        "answers": [
            f"{paraphrase(text, 14)} {generate_text(n, 90)} {answer}"
            for n, text, answer in item_rows
        ],
        "shares": [
            paraphrase(text, num_retained)
            for num_retained in (19, 20, 21)
            for _, text, _ in item_rows
        ],
    }
    cases = [(kind, text) for kind, texts in injected.items() for text in texts]
    docs = documents(
        spark, [(n, embed_passage(text, n)) for n, (_, text) in enumerate(cases)]
    )
    items = make_df(spark, item_rows, item_id="int64", text="string", answer="string")
    actual = find_leaked_items(docs, items)
    brute_force = find_leaked_items(
        docs, items, LeakCriteria(min_cosine=-np.inf, rank=1)
    )
    hits = {kind: [] for kind in injected}
    for n, item_ids in brute_force.items():
        hits[cases[n][0]].append(actual.get(n) == item_ids)
    record_property(
        "recall", {kind: (sum(flags), len(flags)) for kind, flags in hits.items()}
    )
    assert actual.keys() <= brute_force.keys()
    assert sum(hits["runs"]) == len(injected["runs"])
    assert sum(hits["answers"]) == len(hits["answers"]) > 50
    assert sum(hits["shares"]) >= 0.95 * len(hits["shares"]) > 150


def test_weak_matches_require_answer_or_long_exact_match(spark):
    question = [f"q{n}" for n in range(30)]
    partial_question = " ".join(
        word if i % 2 else "other" for i, word in enumerate(question)
    )
    rows = [
        (1, f"{partial_question} {generate_text(1, 200)} It is Forty-Two."),
        (2, f"{partial_question} {generate_text(2, 200)} It is forty-three."),
        (3, embed_passage("forty two", 3)),
        (4, embed_passage(" ".join(question[:14]), 4)),
        (5, embed_passage(" ".join(question[-8:]), 5)),
        (6, embed_passage("yes indeed", 6)),
        *((n, generate_text(n, 30)) for n in range(10, 400)),
    ]
    item_rows = [
        (7, " ".join(question), "forty two"),
        (8, "Yes indeed", None),
        (9, None, None),
    ]
    items = make_df(spark, item_rows, item_id="int64", text="string", answer="string")
    assert find_leaked_items(documents(spark, rows), items) == {1: [7], 4: [7]}
    leaks_without_cosine = find_leaked_items(
        documents(spark, rows), items, LeakCriteria(min_cosine=np.inf)
    )
    assert leaks_without_cosine == {1: [7], 4: [7]}


def test_drop_leaks_handles_edge_cases_skew_and_multiple_shards(spark, spread_out):
    clean = [*EDGE_CASE_DOCS, *((n, generate_text(n, 80)) for n in range(100, 130))]
    contaminated = [(n, embed_passage(BENCHMARK_ITEMS[0][1], n)) for n in range(30)] + [
        (None, BENCHMARK_ITEMS[1][1])
    ] * 2
    contaminated.append((50, f"{generate_text(50, 100_000)} {BENCHMARK_ITEMS[9][1]}"))
    docs = with_clashing_columns(documents(spark, clean + contaminated))
    items = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS[:9],
            BENCHMARK_ITEMS[0],
            (None, BENCHMARK_ITEMS[9][1]),
            (20, ""),
            (21, None),
        ],
    )
    decontaminated_df = drop_leaks(docs, items, LeakCriteria(shard_bytes=800))
    assert decontaminated_df.columns == docs.columns and to_multiset(
        decontaminated_df.select("doc_id", "text")
    ) == to_multiset(clean)


def test_handles_empty_inputs(spark):
    docs = documents(spark, EDGE_CASE_DOCS)
    for item_rows in ([], [(1, None)]):
        assert to_multiset(
            drop_leaks(docs, benchmark(spark, item_rows))
        ) == to_multiset(EDGE_CASE_DOCS)
    assert find_leaks(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS[:2])
    ).isEmpty()


def test_finds_leaks_in_sample_data_without_shuffle(spark, sample_dir):
    items = [
        text.lower() for (text,) in read_table_rows(sample_dir, "benchmark", "text")
    ]
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [(n, any(map(text.lower().__contains__, items))) for n, text in rows]
    result = benchmark_leaks(spark, sample_dir)
    assert to_multiset(result.select("doc_id", "contaminated")) == to_multiset(expected)
    assert any(
        is_contaminated for _, is_contaminated in expected
    ) and "Exchange" not in get_physical_plan(result)
