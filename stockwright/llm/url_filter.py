"""Allow or block pages using the longest rule that matches their URL."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    raise_error,
    regexp_extract,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
)

from stockwright.llm.columns import unique_column_name
from stockwright.operators.joins import lookup_join

VERDICTS = ("allow", "block")
URL_PATTERN = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Trie key that separates host labels from path segments. It cannot collide with either.
PATH_SEPARATOR = "/"

# A rule's length, verdict and text. The maximum tuple is selected, so block wins length ties.
Match = tuple[int, str, str]
MATCH_TYPE = "struct<length: int, verdict: string, rule: string>"


@dataclass(slots=True)
class RuleTrie:
    """Trie of rules, keyed by reversed host labels and then by complete path segments."""

    children: dict[str, "RuleTrie"] = field(default_factory=dict)
    # Rules that end at this node, keyed by the part of their path after the last slash.
    endings: dict[str, Match] = field(default_factory=dict)

    def add(self, host: str, path: str, verdict: str) -> None:
        *segments, last_segment = path.split("/")
        node = self
        for key in (*reversed(host.split(".")), PATH_SEPARATOR, *segments):
            node = node.children.setdefault(key, RuleTrie())
        node.endings[last_segment] = (len(host + path), verdict, host + path)

    def matches(self, host: str, path: str) -> Iterator[Match]:
        """Yield every rule that matches the host and path."""
        segments = path.split("/")
        for domain_node in self._walk(reversed(host.split("."))):
            for path_node, segment in zip(
                domain_node._walk([PATH_SEPARATOR, *segments]), segments
            ):
                yield from path_node._ending_in(segment)

    def _walk(self, keys: Iterable[str]) -> Iterator["RuleTrie"]:
        node = self
        for key in keys:
            if (node := node.children.get(key)) is None:
                return
            yield node

    def _ending_in(self, segment: str) -> Iterator[Match]:
        if len(self.endings) <= len(segment):
            prefixes = filter(segment.startswith, self.endings)
        else:
            prefixes = self.endings.keys() & (
                segment[:size] for size in range(len(segment) + 1)
            )
        return map(self.endings.get, prefixes)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    broadcast_bytes: int = 2 << 20,
) -> DataFrame:
    """Add the URL's ``host`` and ``path``, best matching ``rule`` and ``verdict`` to each page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The rule with the longest combined
    host and path takes precedence, and block wins ties. If no rule matches, the verdict is
    ``default``. Hosts are case-insensitive (ASCII only) and paths are case-sensitive.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Rules
    without a host are ignored, and a null path is treated as empty. Duplicate pages are
    preserved, and input columns named like the four added columns are overwritten.

    Rule sets with up to ``broadcast_bytes`` of text are broadcast as a trie to avoid a shuffle.
    Larger ones are joined as a table of trie nodes.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    rules = _validate_rules(rules)
    url = coalesce("url", lit(""))
    parsed_pages = pages.withColumns(
        {
            "host": _lower(regexp_extract(url, URL_PATTERN, 1)),
            "path": regexp_extract(url, URL_PATTERN, 2),
        }
    )
    match_column = unique_column_name(parsed_pages, "best")
    rule_bytes = rules.selectExpr(
        "coalesce(sum(octet_length(host || path)), 0)"
    ).first()[0]
    match_rules = (
        _match_by_broadcast if rule_bytes <= broadcast_bytes else _match_by_join
    )
    verdict = coalesce(f"{match_column}.verdict", lit(default))
    matched = match_rules(parsed_pages, rules, match_column)
    return matched.withColumns(
        {"rule": col(f"{match_column}.rule"), "verdict": verdict}
    ).drop(match_column)


def _lower(host: Column) -> Column:
    return translate(host, UPPER_CASE, UPPER_CASE.lower())


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Validate verdicts, then normalize and deduplicate the rules by host and path."""
    verdict = when(col("verdict").isin(*VERDICTS), col("verdict")).otherwise(
        raise_error(f"A rule's verdict must be one of {VERDICTS}")
    )
    host = _lower(col("host")).alias("host")
    path = coalesce("path", lit("")).alias("path")
    return (
        rules.filter("host != ''")
        .groupBy(host, path)
        .agg(F.max(verdict).alias("verdict"))
    )


class _SerializableTrie:
    """Serializes as a flat list of rules, since pickling a deep trie would overflow the stack."""

    def __init__(self, rules: list[tuple[str, str, str]]):
        self.rules = rules

    def __reduce__(self):
        return _build_trie, (self.rules,)


def _build_trie(rules: list[tuple[str, str, str]]) -> RuleTrie:
    trie = RuleTrie()
    for rule in rules:
        trie.add(*rule)
    return trie


def _match_by_broadcast(pages: DataFrame, rules: DataFrame, name: str) -> DataFrame:
    rule_tuples = [tuple(rule) for rule in rules.collect()]
    trie = pages.sparkSession.sparkContext.broadcast(_SerializableTrie(rule_tuples))
    arrow_type = pa.struct(
        {"length": pa.int32(), "verdict": pa.string(), "rule": pa.string()}
    )

    @arrow_udf(MATCH_TYPE)
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches_per_url = map(trie.value.matches, hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [max(matches, default=None) for matches in matches_per_url], arrow_type
        )

    return pages.withColumn(name, longest_match("host", "path"))


def _match_by_join(pages: DataFrame, rules: DataFrame, name: str) -> DataFrame:
    """Join URLs to rules on host suffix, then on path prefixes of that domain's rule lengths."""
    rule_text = concat("host", "path")
    nodes = rules.select(
        col("host").alias("domain"),
        col("path").alias("prefix"),
        struct(length(rule_text), "verdict", rule_text).cast(MATCH_TYPE).alias(name),
    )
    prefix_lengths = nodes.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    label_counts = sequence(lit(1), F.size(split("host", r"\.")))
    domains = transform(label_counts, _host_suffix)
    urls = (
        pages.select("host", "path").distinct().withColumn("domain", explode(domains))
    )
    prefixes = lookup_join(urls, prefix_lengths, ["domain"], "inner").selectExpr(
        "host",
        "path",
        "domain",
        "explode(transform(lengths, n -> left(path, n))) AS prefix",
    )
    matches = lookup_join(prefixes, nodes, ["domain", "prefix"], "inner")
    longest_matches = matches.groupBy("host", "path").agg(F.max(name).alias(name))
    return lookup_join(pages, longest_matches, ["host", "path"])


def _host_suffix(count: Column) -> Column:
    return call_function("substring_index", col("host"), lit("."), -count)
