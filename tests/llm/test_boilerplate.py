"""Tests for boilerplate removal against a pure Python reference implementation."""

import random
from collections import Counter

from stockwright.llm.boilerplate import (
    MAX_RATIO,
    MIN_PAGES,
    find_boilerplate_lines,
    strip_boilerplate,
)
from stockwright.llm.queries import texts_without_boilerplate
from tests.comparison import to_multiset, get_physical_plan, to_tuples
from tests.llm.corpora import (
    make_df,
    uses_python_udf,
    read_table_rows,
    with_clashing_columns,
)


def pages(spark, rows):
    return make_df(spark, rows, doc_id="int64", source="string", text="string")


def reference_strip_boilerplate(
    rows: list[tuple], max_ratio: float, min_pages: int
) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.replace("\r", "").replace("\t", " ").strip(" ")

    distinct_pages = {(host, text or "") for _, host, text in rows}
    page_counts = Counter(host for host, _ in distinct_pages)
    doc_frequencies = Counter(
        (host, line)
        for host, text in distinct_pages
        for line in set(map(normalize_line, text.split("\n")))
    )
    boilerplate_lines = {
        (host, line)
        for (host, line), count in doc_frequencies.items()
        if line and count >= min_pages and count / page_counts[host] > max_ratio
    }
    result = []
    for doc_id, host, text in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line
            for line in lines
            if (host, normalize_line(line)) not in boilerplate_lines
        ]
        result.append(
            (
                doc_id,
                host,
                text and "\n".join(content_lines),
                len(lines) - len(content_lines),
            )
        )
    return result


def test_detects_boilerplate_by_document_frequency_per_host(spark):
    rows = [
        (n, "shop", f"Menu\nitem {n}\n\n" + "Sale\n" * (n < 2) + " Menu\r")
        for n in range(4)
    ]
    rows += [(10 + n, "blog", f"post {n}" + "\nMenu" * (n < 2)) for n in range(5)]
    result = {
        row.doc_id: row[2:]
        for row in strip_boilerplate(pages(spark, rows), "source", 0.5, 2).collect()
    }
    assert result[0] == ("item 0\n\nSale", 2)
    assert result[10] == ("post 0\nMenu", 0)
    boilerplate_lines = find_boilerplate_lines(pages(spark, rows), "source", 0.5, 2)
    assert to_tuples(boilerplate_lines.drop("line")) == [("shop", 4, 4)]


def test_edge_case_pages_match_reference(spark, spread_out):
    rng = random.Random(4)
    lines = [
        "menu",
        " menu\t",
        "Menu",
        "",
        " ",
        "©😀",
        "footer\r",
        *map(str, range(25)),
    ]
    rows = [
        (
            n % 150 or None,
            rng.choice(["a", "a", "b", "", None]),
            "\n".join(rng.choices(lines, k=n % 7)),
        )
        for n in range(200)
    ]
    rows += [(1, "a", None), (2, None, None), *[(3, "c", "copied\npage")] * 20]
    rows += [(4, "a", "menu\nlong page\n" * 50_000)]
    docs = with_clashing_columns(pages(spark, rows))
    result = strip_boilerplate(docs, "source", 0.1, 3)
    assert sorted(result.columns) == sorted(docs.columns)
    actual = result.select("doc_id", "source", "text", "lines_removed")
    assert to_multiset(actual) == to_multiset(reference_strip_boilerplate(rows, 0.1, 3))
    assert strip_boilerplate(pages(spark, []), "source").isEmpty()


def test_strips_sample_documents_without_python_udf_or_hash_shuffle(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "source", "text")
    expected = reference_strip_boilerplate(rows, MAX_RATIO, MIN_PAGES)
    result = texts_without_boilerplate(spark, sample_dir)
    assert to_multiset(result) == to_multiset(expected) and any(
        lines_removed for *_, lines_removed in expected
    )
    assert not uses_python_udf(result) and "Exchange hash" not in get_physical_plan(
        result
    )
