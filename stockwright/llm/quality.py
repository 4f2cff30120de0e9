"""Rule-based quality filtering: a table of thresholds, compiled into one projection."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    get,
    inline,
    least,
    lit,
    regexp_count,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from stockwright.llm.columns import WHITESPACE, bind, text_or_empty

REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was with on by as this be are at from have not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par sur au pas avec
    de la que el en y los del se las por un para con no una su al es lo
    """.split())


class Threshold(NamedTuple):
    """Inclusive bounds for a quality measure. A bound of None means unbounded."""

    measure: str
    minimum: float | None = None
    maximum: float | None = None


THRESHOLDS = (
    Threshold("n_words", minimum=20),
    Threshold("mean_word_length", 3, 10),
    Threshold("symbols_per_word", maximum=0.1),
    Threshold("stop_word_share", minimum=0.04),
    Threshold("capital_share", maximum=0.3),
    Threshold("repeat_word_share", maximum=0.3),
    Threshold("stutter_share", maximum=0.3),
    Threshold("dup_line_share", maximum=0.5),
    Threshold("bullet_line_share", maximum=0.9),
    Threshold("ellipsis_line_share", maximum=0.3),
)


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add text counts, ``failed_rules`` (measure names) and a ``kept`` flag to every row.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. The
    counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in
    duplicate 8-grams). A threshold can refer to one of these counts or a measure in
    ``THRESHOLDS``. Pass ``stop_words`` for languages that ``STOP_WORDS`` does not cover.

    Null or blank text has zero counts and null ratios, so it can only fail count rules. Each row
    is evaluated independently in O(n log n) time. Existing output columns are overwritten.
    """
    text = coalesce("text", lit(""))
    counts = bind(
        _split_words(text), lambda words: _compute_text_counts(text, words, stop_words)
    )
    report = bind(
        counts, lambda text_counts: _evaluate_thresholds(text_counts, thresholds)
    )
    # Unlike an alias, a generator is not inlined into downstream filters and recomputed.
    return docs.drop(*COUNT_COLUMNS, "failed_rules", "kept").select(
        "*", inline(array(report))
    )


def keep_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their original columns unchanged."""
    wrapped = docs.select(struct("*").alias("original"), text_or_empty())
    return (
        assess_quality(wrapped, thresholds, stop_words)
        .filter("kept")
        .select("original.*")
    )


def _evaluate_thresholds(counts: Column, thresholds: Sequence[Threshold]) -> Column:
    def ratio(numerator: str, denominator: str) -> Column:
        return try_divide(counts[numerator], counts[denominator])

    measures = {
        **{name: counts[name] for name in COUNT_COLUMNS},
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "stop_word_share": ratio("n_stop_words", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "stutter_share": ratio("n_stutters", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "bullet_line_share": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_share": ratio("n_ellipsis_lines", "n_lines"),
    }
    if unknown := {rule.measure for rule in thresholds} - measures.keys():
        raise ValueError(
            f"Unknown measures {sorted(unknown)}; choose from {list(measures)}"
        )
    violations = [
        when((measures[name] < lit(minimum)) | (measures[name] > lit(maximum)), name)
        for name, minimum, maximum in thresholds
    ]
    failed_rules = array_compact(array(*violations).cast("array<string>"))
    return struct(
        *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS),
        failed_rules.alias("failed_rules"),
        (size(failed_rules) == 0).alias("kept"),
    )


def _split_words(text: Column) -> Column:
    # Splitting on a single literal character bypasses the regex engine.
    for char in WHITESPACE.replace(" ", ""):
        text = replace(text, lit(char), lit(" "))
    return array_remove(split(text, " "), "")


def _compute_text_counts(
    text: Column, words: Column, stop_words: Collection[str]
) -> Column:
    stop_word_variants = {
        form + punctuation
        for word in stop_words
        for form in (word, word.capitalize())
        for punctuation in ("", ",", ".")
    }

    def count_where(items: Column, predicate) -> Column:
        return size(F.filter(items, predicate))

    def build_counts(lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": count_where(
                words, lambda word: word.isin(sorted(stop_word_variants))
            ),
            "n_stutters": count_where(words, lambda word, i: word == get(words, i + 1)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_where(
                lines, lambda line: line.rlike(r"\A\s*+[-*•]\s")
            ),
            "n_ellipsis_lines": count_where(lines, _ends_in_ellipsis),
        }
        return struct(*(count.alias(name) for name, count in counts.items()))

    return bind(
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")), build_counts
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(replace(line, lit("\r")))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(ngram.alias("window"), start.alias("start"))

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_ngram)
    n_repeated = bind(sort_array(ngrams), _count_words_in_duplicate_ngrams)
    # Most texts have no duplicate n-grams, and checking hashes is far faster than building strings.
    may_repeat = size(array_distinct(_hash_ngrams(words, REPEAT_WINDOW))) < size(words)
    return when((size(words) > REPEAT_WINDOW) & may_repeat, n_repeated).otherwise(0)


def _hash_ngrams(words: Column, length: int) -> Column:
    """Hash the n-gram of ``length`` words at each position. ``length`` must be a power of two."""
    if length == 1:
        return transform(words, lambda word: xxhash64(word))

    def combine_halves(half_hashes: Column) -> Column:
        shifted = F.slice(half_hashes, length // 2 + 1, size(half_hashes))
        return zip_with(half_hashes, shifted, lambda left, right: xxhash64(left, right))

    return bind(_hash_ngrams(words, length // 2), combine_halves)


def _count_words_in_duplicate_ngrams(ranked: Column) -> Column:
    """Count the words covered by duplicate n-grams, which are adjacent in the sorted ``ranked``."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        previous = get(ranked, i - 1)
        following = get(ranked, i + 1)
        return (entry["window"] == previous["window"]) | (
            entry["window"] == following["window"]
        )

    def count_covered_words(starts: Column) -> Column:
        disjoint_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(disjoint_lengths, lit(0), lambda acc, x: acc + x)

    return bind(
        sort_array(F.filter(ranked, is_duplicate)["start"]), count_covered_words
    )
