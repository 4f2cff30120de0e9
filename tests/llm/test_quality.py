"""Test quality counts against a Python reference, and filter results against examples and labels."""

import random
import re
from collections import Counter

import pytest

from stockwright.llm.quality import (
    COUNT_COLUMNS,
    Threshold,
    assess_quality,
    keep_quality,
)
from stockwright.llm.queries import quality_verdicts
from tests.comparison import to_multiset, get_physical_plan, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    uses_python_udf,
    read_table_rows,
    with_clashing_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_counts_match_reference(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "\n", "#😀\t", "b\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 70))) for n in range(300)
    ] + EDGE_CASE_DOCS
    rows += [
        (400, "a " * 8),
        (401, "a " * 9),
        (402, f"{generate_text(1, 60_000)} {generate_text(1, 40_000)}"),
    ]
    assessed_df = assess_quality(with_clashing_columns(documents(spark, rows)))
    assert to_multiset(assessed_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        [(n, *reference_counts(t)) for n, t in rows]
    )


def test_each_violation_is_reported_in_failed_rules(spark):
    words = generate_text(3, 60).split()
    lines = [" ".join(words[i : i + 6]) for i in range(0, 60, 6)]
    failing_texts = {
        "n_words": " ".join(words[:19]),
        "mean_word_length": " ".join([*words, "x" * 500]),
        "symbols_per_word": " ".join([*words, "#" * 7]),
        "stop_word_share": " ".join(f"q{word}" for word in words),
        "capital_share": " ".join(
            word.upper() if len(word) > 4 else word for word in words
        ),
        "repeat_word_share": " ".join(words + words[:11]),
        "stutter_share": " ".join(f"{word} {word}" for word in words),
        "dup_line_share": "\n".join(
            [" ".join(words), *"ab cd ab ef ab cd ef cd ab".split()]
        ),
        "bullet_line_share": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_share": "...\r\n".join(lines),
    }
    boundary_texts = [
        " ".join(words[:20]),
        " ".join(words[:51] + words[:9]),
        "\n".join(lines),
    ]
    texts = [*failing_texts.values(), *boundary_texts, None]
    assessed_df = assess_quality(documents(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    expected = (
        [([name], False) for name in failing_texts]
        + [([], True)] * 3
        + [(["n_words"], False)]
    )
    assert to_tuples(assessed_df.select("failed_rules", "kept")) == expected


def test_filter_preserves_columns_and_computes_metrics_once(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCS))
    filtered_df = keep_quality(docs, [Threshold("n_words", 4, 4)])
    assert get_physical_plan(filtered_df).count("array_remove") == 1
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df
    ) == to_multiset(docs.filter("doc_id = 9006"))
    assert to_multiset(keep_quality(docs, [])) == to_multiset(docs)
    assert keep_quality(documents(spark, [])).isEmpty()


def test_rejects_unknown_metric(spark):
    with pytest.raises(ValueError, match="beauty"):
        assess_quality(documents(spark, []), [Threshold("beauty", minimum=1)])


def test_filter_results_agree_with_labels(spark, sample_dir):
    result = quality_verdicts(spark, sample_dir)
    rows = {row.doc_id: row for row in result.collect()}
    assert not uses_python_udf(result) and "Exchange" not in get_physical_plan(result)
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        num_words, *_, num_repeated = counts = reference_counts(text)
        assert rows[doc_id][1:7] == (
            *counts,
            num_words < 20 or 100 * num_repeated > 30 * num_words,
        )
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    matches = [
        rows[n].kept == bool(label) for n, label in labels if rows[n].n_words >= 20
    ]
    assert sum(matches) >= 0.98 * len(matches)
