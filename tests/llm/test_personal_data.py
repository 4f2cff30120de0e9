"""Test PII redaction against reference regexes and worked examples. All PII here is synthetic."""

import hashlib
import random
import re

from stockwright.llm.personal_data import RedactionPolicy, sanitise
from stockwright.llm.queries import personal_data_spans
from tests.comparison import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    uses_python_udf,
    read_table_rows,
    with_clashing_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_redact(text: str | None) -> str:
    result, cursor = "", 0
    for kind, start, end in sorted(
        reference_spans(text), key=lambda s: (s[1], -s[2], s[0])
    ):
        if start >= cursor:
            result += f"{text[cursor:start]}[{kind.upper()}]"
        cursor = max(cursor, end)
    return result + (text or "")[cursor:]


def test_entities_match_reference_detectors(spark, spread_out):
    fragments = [
        "a@b.cc",
        "x_y",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "256",
        "007",
        "10.0.0.1",
        "😀",
        "é",
        "\n",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-9999",
        "%q@r.s",
    ]
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 14)))) for n in range(600)
    ] + EDGE_CASE_DOCS
    rows += [(None, "a@b.cc"), (None, "a@b.cc")]
    result = sanitise(
        with_clashing_columns(documents(spark, rows)), RedactionPolicy(max_disclosure=2)
    )
    actual = [
        (n, text, tuple(sorted(s[:3] for s in spans)))
        for n, text, spans in result.collect()
    ]
    expected = [
        (n, reference_redact(text), tuple(sorted(reference_spans(text))))
        for n, text in rows
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert not uses_python_udf(result)


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    # The address is in 2 of 40 documents, so its information content is log 20. A term that
    # co-occurs in both and has document frequency n has disclosure risk 1 - log(n / 2) / log 20:
    # 1 for "zanzibar" and "cardiologist", 0.86 for "oboe" (n = 3), 0.77 for "tuba" (n = 4).
    rows = [
        (1, "The Zanzibar cardiologist kim@clinic.example plays oboe and tuba once"),
        (
            2,
            "KIM@clinic.example: oboe, tuba, cardiologist, zanzibar"
            + " the" * 30
            + " Zanzibar!",
        ),
        (3, "the oboe and the tuba"),
        (4, "the tuba of lee@band.example"),
        *((n, f"the car and the obol {n}") for n in range(5, 41)),
    ]
    result = {row.doc_id: row for row in sanitise(documents(spark, rows)).collect()}
    assert result[1].text == "The [TERM] car* [EMAIL] plays obo* and tuba once"
    assert result[1].spans[0] == ("term", 4, 12, "[TERM]")
    assert (
        result[2].text == "[EMAIL]: obo*, tuba, car*, [TERM]" + " the" * 30 + " [TERM]!"
    )
    # "of" and this address occur only here. The smoothed risk is 1 - log 2 / log 40 = 0.81.
    assert result[4].text == "the tuba [TERM] [EMAIL]"
    assert all(
        (result[n].text, result[n].spans) == (text, [])
        for n, text in [rows[2], *rows[4:]]
    )


def test_quasi_identifiers_are_redacted_at_any_distance_from_entity(spark):
    filler = " the" * 40
    rows = [(n, f"Zanzibar{filler} {n} kim@clinic.example") for n in range(3)]
    rows += [(n, f"Quixote 12 the 4111111111111111 the {n}") for n in range(3, 6)]
    rows += [(n, f"the {n % 6}") for n in range(6, 60)]
    texts = dict(sanitise(documents(spark, rows)).select("doc_id", "text").collect())
    assert all(texts[n] == f"[TERM]{filler} {n} [EMAIL]" for n in range(3))
    assert all(texts[n] == f"[TERM] [TERM] the [CARD] the {n}" for n in range(3, 6))


def test_term_overlapping_entity_does_not_leak_pii(spark):
    rows = [(1, "the x4111111111111111"), (2, "x4111111111111111 the")] + [
        (9, "the x41")
    ] * 30
    texts = {row.text for row in sanitise(documents(spark, rows)).collect()}
    assert texts == {"the [TERM][CARD]", "[TERM][CARD] the", "the x41"}


def test_disclosure_risk_is_scored_for_single_document_entities(spark):
    # The smoothed disclosure risk of a term with document frequency n is 1 - log(n + 1) / log 200:
    # 0.87 for "zanzibar" (n = 1), 0.79 for "tuba" (n = 2).
    rows = [(1, "the tuba Zanzibar kim@clinic.example"), (2, "tuba")] + [
        (9, "the")
    ] * 198
    texts = {row.text for row in sanitise(documents(spark, rows)).collect()}
    assert texts == {"the tuba [TERM] [EMAIL]", "tuba", "the"}


def test_duplicate_texts_do_not_inflate_disclosure_risk(spark):
    rows = [(n, "zanzibar kim@clinic.example") for n in range(3)] + [(9, "other")] * 30
    texts = {row.text for row in sanitise(documents(spark, rows)).collect()}
    assert texts == {"zanzibar [EMAIL]", "other"}


def test_handles_long_character_runs_and_many_entities(spark):
    long_runs = " @ ".join(["a" * 300_000, "1" * 300_000, "1 " * 100_000])
    rows = [(1, long_runs), (2, "é a@b" + ".c" * 100_000), (3, "é a@b.cc " * 20_000)]
    texts = {row.doc_id: row.text for row in sanitise(documents(spark, rows)).collect()}
    assert texts == {1: long_runs, 2: "é [EMAIL]", 3: "é [EMAIL] " * 20_000}


def test_handles_empty_input(spark):
    assert sanitise(documents(spark, [])).isEmpty()


def test_sample_document_span_digests_match_reference(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    result = personal_data_spans(spark, sample_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = reference_spans(texts[row.doc_id])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(spans)
        assert list(row[1:5]) == [
            sum(s[0] == kind for s in spans) for kind in REFERENCE_DETECTORS
        ]
