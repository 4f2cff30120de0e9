"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode_outer,
    inline,
    lit,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from stockwright.llm.columns import bind, exactly
from stockwright.operators.joins import lookup_join
from stockwright.sources.workspace import stage

MAX_RATIO = 0.01
MIN_PAGES = 5


def find_boilerplate_lines(
    docs: DataFrame, host: str, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Find lines on more than ``max_ratio`` of a host's pages and on at least ``min_pages`` pages.

    Returns ``host``, ``line`` (a 64-bit hash), ``pages`` and ``host_pages``. ``min_pages`` protects
    the content of small sites, where a single page is a large fraction of the total. Lines are
    normalized by removing carriage returns, replacing tabs with spaces and trimming. Blank lines
    are never boilerplate.

    Each line is counted once per page. Identical pages are deduplicated per host, so the content
    of a repeatedly crawled page is not mistaken for boilerplate. Null text is treated as an empty
    page, and pages with a null host are grouped as one site.
    """
    text = coalesce("text", lit(""))
    # Append a null sentinel to every page; its count gives the host's total page count.
    line_hashes = array_append(array_distinct(array_compact(_hash_lines(text))), None)
    counts_df = stage(
        docs.select(
            exactly(host).alias("host"),
            xxhash64(text).alias("page"),
            line_hashes.alias("all"),
        )
        .select("host", "page", explode_outer("all").alias("line"))
        .groupBy("host", "line")
        .agg(count_distinct("page").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    totals_df = counts_df.filter("line IS NULL").selectExpr(
        "host", "pages AS host_pages"
    )
    line_stats_df = lookup_join(
        counts_df.filter("line IS NOT NULL"),
        totals_df,
        ["host"],
        "inner",
        nulls_match=True,
    )
    return line_stats_df.filter(col("pages") / col("host_pages") > max_ratio)


def strip_boilerplate(
    docs: DataFrame,
    host: str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str = "lines_removed",
) -> DataFrame:
    """Remove the lines found by ``find_boilerplate_lines`` from ``text``, keeping every row.

    ``host`` is the name of the site column. The remaining lines are unchanged and stay in order.
    Null text stays null, and a boilerplate-only page becomes empty. The number of removed lines
    is written to ``count_as``, replacing any input column with that name.

    Regardless of page count, a host's boilerplate line count is at most its mean lines per page
    divided by ``max_ratio``, so the hashes fit in one row. The texts are shuffled only if Spark
    finds those rows too large to broadcast.
    """
    boilerplate_df = stage(
        find_boilerplate_lines(docs, host, max_ratio, min_pages)
        .groupBy("host")
        .agg(collect_list("line").alias("boilerplate"))
    )
    nested_df = docs.drop(count_as).select(
        exactly(host).alias("host"), struct("*").alias("original")
    )
    text = col("original.text")
    cleaned_df = lookup_join(
        nested_df, boilerplate_df, ["host"], nulls_match=True
    ).select(
        "original",
        inline(
            array(
                bind(
                    _hash_lines(text),
                    lambda hashes: _remove_boilerplate_lines(text, hashes),
                )
            )
        ),
    )
    updated_struct = col("original").withField("text", col("text")).alias("original")
    removed_count = col("removed").alias(count_as)
    return cleaned_df.select(updated_struct, "removed").select(
        "original.*", removed_count
    )


def _hash_lines(text: Column) -> Column:
    """Hash each normalized line, returning null for blank lines."""
    normalized = replace(replace(text, lit("\r")), lit("\t"), lit(" "))
    return transform(
        split(normalized, "\n"),
        lambda line: when(trim(line) != "", xxhash64(trim(line))),
    )


def _remove_boilerplate_lines(text: Column, line_hashes: Column) -> Column:
    def filter_lines(boilerplate_hashes: Column) -> Column:
        def is_content_line(_: Column, i: Column) -> Column:
            return ~coalesce(
                array_contains(boilerplate_hashes, line_hashes[i]), lit(False)
            )

        return F.filter(split(text, "\n"), is_content_line)

    def build_result(lines: Column) -> Column:
        removed_count = coalesce(
            array_size(line_hashes) - array_size(lines), lit(0)
        ).cast("long")
        return struct(
            array_join(lines, "\n").alias("text"), removed_count.alias("removed")
        )

    return bind(
        bind(array_intersect("boilerplate", line_hashes), filter_lines), build_result
    )
