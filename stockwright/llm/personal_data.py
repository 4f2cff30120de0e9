"""Redact personal data (PII) from text, along with the terms that could disclose it.

Protected entities are detected by regex. A term discloses an entity to the degree that their
pointwise mutual information approaches the entity's information content (Sánchez and Batet,
"C-sanitized", 2016), both estimated from document counts over the whole corpus.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    exists,
    explode_outer,
    forall,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    reverse,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from stockwright.llm.columns import bind, text_or_empty
from stockwright.operators.joins import semi_join, lookup_join
from stockwright.sources.workspace import stage

TERM = "term"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, replacement: string>>"
)
_SPAN_COLUMNS = ("row", "kind", "start", "end", "byte_start", "byte_end")

Generaliser = Callable[[Column], Column]


class Detector(NamedTuple):
    """Detects one entity type as leftmost non-overlapping regex matches validated by ``passes``.

    ``clues`` is a prefilter: every match contains one of these substrings, so texts with none
    of them are skipped.
    """

    kind: str
    pattern: str
    clues: Sequence[str] = ("",)
    passes: Callable[[Column], Column] = isnotnull


def _digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_weight(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    weights = transform(reverse(_digits(value)), luhn_weight)
    checksum = aggregate(weights, lit(0), lambda acc, weight: acc + weight)
    return size(_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return size(_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change the matches. They keep matching linear
# and prevent stack overflows on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "0123456789", _is_ip_address),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", "0123456789", _is_card),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone),
)


def masked_ending(term: Column) -> Column:
    """Mask everything after the first three characters, e.g. ``902*`` for a postcode."""
    return concat(substring(term, 1, 3), lit("*"))


class RedactionPolicy(NamedTuple):
    """The entity types to redact and the disclosure threshold for related terms.

    ``max_disclosure`` is a fraction of the entity's information content; at 1 the term implies
    the entity. Co-occurrence is counted per document, regardless of distance. A pair seen in
    only one distinct text may be coincidental, so the estimate is smoothed by counting the term
    as if that text also occurred without the entity. ``generalise`` maps a lower-case term to a
    broader one.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.8
    generalise: Generaliser = masked_ending


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return each row's ``doc_id``, redacted ``text`` and the ``spans`` replaced in the original.

    Entities are replaced with ``[EMAIL]``, ``[IP]`` and so on. In any document containing an
    entity, terms that exceed its disclosure threshold are generalised, or replaced with ``[TERM]``
    if the generalised form also exceeds it. Documents without entities pass through unchanged
    and are never shuffled.

    Spans are sorted by start and use code point offsets, end exclusive. Entities of different
    types may overlap; all are listed, and the first one's replacement covers them. A disclosing
    term that overlaps an entity becomes ``[TERM]``. Null text becomes an empty string. Duplicate
    rows are counted and returned as separate documents.
    """
    texts = docs.select("doc_id", text_or_empty())
    has_entity = reduce(or_, map(_has_valid_match, policy.detectors))
    id_columns = {"row": monotonically_increasing_id(), "digest": xxhash64("text")}
    pii_docs = stage(texts.filter(has_entity).withColumns(id_columns))
    mentions = stage(
        _find_entity_spans(pii_docs, policy.detectors).withColumn(
            "entity", concat_ws(":", "kind", lower("value"))
        )
    )
    row_entities = stage(_build_row_entity_pairs(mentions))
    disclosures = stage(_find_disclosing_terms(texts, pii_docs, row_entities, policy))
    spans = mentions.select(
        *_SPAN_COLUMNS, _placeholder().alias("replacement")
    ).unionByName(_find_term_spans(pii_docs, row_entities, disclosures, policy))
    clean_docs = texts.filter(~has_entity).withColumn("spans", array().cast(SPANS_TYPE))
    return _replace_spans(pii_docs, spans).unionByName(clean_docs)


def _placeholder() -> Column:
    return concat(lit("["), upper("kind"), lit("]"))


def _prefilter_text(detector: Detector) -> Column:
    text = col("text")
    return when(reduce(or_, map(text.contains, detector.clues)), text).otherwise("")


def _has_valid_match(detector: Detector) -> Column:
    values = regexp_extract_all(_prefilter_text(detector), lit(detector.pattern), 0)
    return coalesce(exists(values, lambda value: detector.passes(value)), lit(False))


def _find_entity_spans(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per valid match, with its offsets and ``value``.

    Offsets are cumulative sums of match and gap lengths, which avoids rescanning the text.
    """

    def extract_matches(detector: Detector) -> Column:
        def build_match_struct(gaps: Column, value: Column, i: Column) -> Column:
            return struct(
                lit(detector.kind).alias("kind"),
                i.alias("nth"),
                value.alias("value"),
                detector.passes(value).alias("passes"),
                (length(gaps[i]) + length(value)).alias("chars"),
                (octet_length(gaps[i]) + octet_length(value)).alias("bytes"),
            )

        text = _prefilter_text(detector)
        values = regexp_extract_all(text, lit(detector.pattern), 0)
        return bind(
            split(text, detector.pattern),
            lambda gaps: transform(
                values, lambda value, i: build_match_struct(gaps, value, i)
            ),
        )

    cumulative = (
        Window.partitionBy("row", "kind")
        .orderBy("nth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        docs.select("row", inline_outer(concat(*map(extract_matches, detectors))))
        .withColumns(
            {
                "end": F.sum("chars").over(cumulative),
                "byte_end": F.sum("bytes").over(cumulative),
            }
        )
        .filter("passes")
        .withColumn("start", col("end") - length("value"))
        .withColumn("byte_start", col("byte_end") - octet_length("value"))
        .select(*_SPAN_COLUMNS, "value")
    )


def _explode_term_forms(column: str, generalise: Generaliser) -> Column:
    """Explode text into one row per distinct ``form``: its terms and their generalisations."""
    terms = array_distinct(regexp_extract_all(lower(column), lit(TERM_PATTERN), 0))
    forms = bind(terms, lambda arr: array_union(arr, transform(arr, generalise)))
    return explode_outer(forms).alias("form")


def _build_row_entity_pairs(mentions: DataFrame) -> DataFrame:
    """Return distinct (``row``, ``entity``) pairs with the entity's row count, ``with_entity``.

    Entities that occur in exactly the same rows are disclosed by the same terms, so only one
    representative is kept. A long address list is then joined to its terms once, not per address.
    """
    pairs = mentions.select("row", "entity").distinct()
    row_fingerprints = pairs.groupBy("entity").agg(
        count("*").alias("with_entity"),
        struct(F.min("row"), bit_xor(xxhash64("row"))).alias("rows"),
    )
    representatives = row_fingerprints.groupBy("with_entity", "rows").agg(
        F.min("entity").alias("entity")
    )
    return lookup_join(pairs, representatives.drop("rows"), ["entity"], "inner")


def _find_disclosing_terms(
    texts: DataFrame,
    pii_docs: DataFrame,
    row_entities: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return the (``entity``, ``form``) pairs that exceed the policy's disclosure threshold.

    Forms that would stay within the threshold even if they appeared in every document containing
    the entity are pruned before the pairs are counted. This does not affect the result.
    """
    joint_freq, form_freq, entity_freq = map(
        col, ["with_both", "with_form", "with_entity"]
    )
    num_docs = texts.count()
    max_entity_freq = lit(row_entities.agg(F.max(entity_freq)).first()[0] or 1)

    def exceeds_threshold(
        joint_freq: Column, form_freq: Column, entity_freq: Column
    ) -> Column:
        information_content = log(num_docs / entity_freq)
        mutual_information = log(joint_freq / form_freq) + information_content
        return mutual_information > policy.max_disclosure * information_content

    candidates = (
        texts.select(_explode_term_forms("text", policy.generalise))
        .groupBy("form")
        .agg(count("*").alias("with_form"))
        .filter(exceeds_threshold(max_entity_freq, form_freq, max_entity_freq))
    )
    forms = pii_docs.select(
        "row", "digest", _explode_term_forms("text", policy.generalise)
    )
    counts = (
        lookup_join(
            lookup_join(forms, candidates, ["form"], "inner"),
            row_entities,
            ["row"],
            "inner",
        )
        .filter(exceeds_threshold(entity_freq, form_freq, entity_freq))
        .groupBy("entity", "form", "with_entity", "with_form")
        .agg(
            count("*").alias("with_both"),
            (F.min("digest") == F.max("digest")).alias("lone"),
        )
    )
    smoothed = form_freq + when(col("lone"), joint_freq).otherwise(0)
    return counts.filter(exceeds_threshold(joint_freq, smoothed, entity_freq)).select(
        "entity", "form"
    )


def _find_term_spans(
    pii_docs: DataFrame,
    row_entities: DataFrame,
    disclosures: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return a span for each occurrence of a term that discloses an entity in the same document."""
    affected_docs = stage(
        semi_join(pii_docs, semi_join(row_entities, disclosures, ["entity"]), ["row"])
    )
    forms = affected_docs.select("row", _explode_term_forms("text", policy.generalise))
    matched_forms = semi_join(
        lookup_join(forms, disclosures, ["form"], "inner"),
        row_entities,
        ["row", "entity"],
    )
    unsafe_forms = matched_forms.select("row", "form").distinct()
    unsafe_lookup = unsafe_forms.select(
        "row", col("form").alias("general"), lit(True).alias("unsafe")
    )
    generalisations = unsafe_forms.withColumn(
        "general", policy.generalise(col("form"))
    ).join(unsafe_lookup, ["row", "general"], "left")
    terms = _find_entity_spans(
        affected_docs, [Detector(TERM, TERM_PATTERN)]
    ).withColumn("form", lower("value"))
    replacement = coalesce(when(isnull("unsafe"), col("general")), _placeholder())
    return terms.join(generalisations, ["row", "form"]).select(
        *_SPAN_COLUMNS, replacement.alias("replacement")
    )


def _replace_spans(pii_docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Apply the span replacements, slicing the text as bytes for constant-time offset lookup."""
    is_term = col("kind") == TERM
    span_window = Window.partitionBy("row").orderBy(
        "start", desc("end"), is_term, "kind"
    )
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    # The generalised form of a term that overlaps an entity could leak part of that entity.
    overlaps_entity = is_term & (lead("start").over(span_window) < col("end"))
    prev_entity_end = F.max(when(~is_term, col("end"))).over(preceding_window)
    edits_by_row = (
        spans.select(
            row_number().over(span_window).alias("nth"),
            coalesce(F.max("byte_end").over(preceding_window), lit(0)).alias("covered"),
            (col("start") >= coalesce(prev_entity_end, lit(0))).alias("shown"),
            when(overlaps_entity, _placeholder())
            .otherwise(col("replacement"))
            .alias("replacement"),
            *_SPAN_COLUMNS,
        )
        .filter(~is_term | (col("byte_end") > col("covered")))
        .groupBy("row")
        .agg(sort_array(collect_list(struct("*"))).alias("edits"))
    )

    def apply_edits(text_bytes: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            segment = substring(
                text_bytes, (start + 1).cast("int"), (stop - start).cast("int")
            )
            return segment.cast("string")

        def render_edit(edit: Column) -> Column:
            gap = slice_text(
                edit["covered"], greatest(edit["covered"], edit["byte_start"])
            )
            return when(edit["shown"], concat(gap, edit["replacement"]))

        tail = slice_text(array_max("edits.byte_end"), length(text_bytes))
        return concat(array_join(transform("edits", render_edit), ""), tail)

    def to_span(edit: Column) -> Column:
        return struct(*(edit[name] for name in ("kind", "start", "end", "replacement")))

    return pii_docs.join(edits_by_row, "row").select(
        "doc_id",
        bind(col("text").cast("binary"), apply_edits).alias("text"),
        transform("edits", to_span).cast(SPANS_TYPE).alias("spans"),
    )
