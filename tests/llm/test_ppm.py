"""Test byte-level PPM and word unigram scores against pure-Python reference models."""

import zlib
from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql.functions import col, lit

from stockwright.llm.ppm import score_documents
from stockwright.llm.queries import language_model_scores
from tests.comparison import to_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

END = 255


def to_lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


class ReferencePpm:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for backoff in range(order + 1):
                    self.after[context[backoff:]][symbol] += 1

    def events(self, text: str | None) -> list[tuple[bytes, int]]:
        data = bytes([END] * self.order) + to_lowercase_bytes(text) + bytes([END])
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            counts = {
                s: n
                for s, n in self.after[context[backoff:]].items()
                if s not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / denominator
            if counts:
                escape_prob *= len(counts) / denominator
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(log10(self.probability(*event)) for event in self.events(text))


def build_word_scorer(training_texts: list[str | None]):
    counts = Counter(
        token
        for text in training_texts
        for token in [*to_lowercase_bytes(text).split(), None]
    )
    total = counts.total()

    def score(text: str | None) -> tuple:
        frequencies = [
            counts[token] for token in [*to_lowercase_bytes(text).split(), None]
        ]
        base_score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        return len(frequencies), sum(map(bool, frequencies)), total, base_score

    return score


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    def sort_rows(rows: list[tuple]) -> list[tuple]:
        return sorted(
            (-1 if doc_id is None else doc_id, *rest) for doc_id, *rest in rows
        )

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row == pytest.approx(expected_row, rel=1e-9)


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "abba"], 2)
    for context in (b"ab", b"zb", b"zz"):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "broadcast_units"), [(4, 40), (1, 10_000)])
def test_scores_match_reference_models(spark, spread_out, order, broadcast_units):
    rows = [(n, generate_text(n, 60)) for n in range(12)] + [
        (13, "x" * 3000 + " y" * 9000),
        *EDGE_CASE_DOCS,
    ]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 2 == 0
    ]
    ppm = ReferencePpm(training_texts, order)
    score_words = build_word_scorer(training_texts)
    docs = with_clashing_columns(documents(spark, rows))
    scores = score_documents(docs, col("doc_id") % 2 == 0, order, broadcast_units)
    expected = [(doc_id, *score_words(text), ppm.score(text)) for doc_id, text in rows]
    assert_close(to_tuples(scores.drop("bits_per_byte")), expected)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    [row] = score_documents(
        documents(spark, [(1, "abc")]), lit(False), order=1
    ).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)


def test_handles_empty_input(spark):
    assert score_documents(documents(spark, []), lit(True)).isEmpty()


def test_held_out_scores_are_close_to_training_scores(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    score_words = build_word_scorer(
        [text for doc_id, text in rows if doc_id not in held_out_ids]
    )
    scores = language_model_scores(spark, sample_dir).toArrow()
    base_scores = scores.select(
        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    )
    assert_close(
        to_tuples(base_scores), [(doc_id, *score_words(text)) for doc_id, text in rows]
    )
    assert set(scores.filter(scores["held_out"])["doc_id"].to_pylist()) == held_out_ids
    median_bpb = scores.to_pandas().groupby("held_out").bits_per_byte.median()
    assert median_bpb[False] < median_bpb[True] < 1.1 * median_bpb[False] < 3
