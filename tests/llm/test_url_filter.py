"""Compare URL filtering with a brute-force reference that checks every rule against every URL."""

import itertools
import re

import pytest
from pyspark.errors import PySparkException

from stockwright.llm.queries import URL_RULES, url_verdicts
from stockwright.llm.url_filter import apply_url_rules
from tests.comparison import to_multiset, get_physical_plan
from tests.llm.corpora import make_df, read_table_rows, with_clashing_columns

RULES = [
    *URL_RULES,
    ("org", "/a/very/long/path", "block"),
    ("a.org", "/a/", "allow"),
    ("b.org", "", "block"),
    ("x.io", "/a", "allow"),
    ("io", "/a/v", "block"),
    ("deep.io", "/a" * 3000, "block"),
]
HOSTS = """com example.com WWW.Example.COM m.www.example.com notexample.com example.com:80 a.net
    a.org b.org c.b.org x.io deep.io É.com .com com. u@example.com""".split()
URL_SUFFIXES = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/x",
    "/es/1?q=/fr/",
    "?x=/en/",
    "#/en/",
    "//en/",
    "/a/v",
]
URL_SUFFIXES += ["/a/very/long/pathway", "/x://example.com/en/", "/en/\nx", "/a" * 4000]
URLS = [
    f"http://{host}{suffix}" for host, suffix in itertools.product(HOSTS, URL_SUFFIXES)
]
URLS += [None, None, "", "example.com/en/", "://", "file:///en/"]


def reference_verdict(url: str | None, rules, default: str) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), verdict == "block", domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, default))[-2:]


def make_rules_df(spark, rules):
    return make_df(spark, rules, host="string", path="string", verdict="string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_longest_matching_rule_takes_precedence(spark, spread_out, broadcast_bytes):
    pages_df = with_clashing_columns(
        make_df(spark, [(url,) for url in URLS], url="string")
    )
    rules_df = make_rules_df(
        spark, [*RULES, RULES[0], ("B.ORG", None, "allow"), (None, "/", "block")]
    )
    verdicts_df = apply_url_rules(pages_df, rules_df, "block", broadcast_bytes)
    expected = [(url, "x", *reference_verdict(url, RULES, "block")) for url in URLS]
    assert to_multiset(
        verdicts_df.select("url", "best", "host", "path", "rule", "verdict")
    ) == to_multiset(expected)


def test_empty_tables(spark):
    pages_df = make_df(spark, [("http://a.com/",)], url="string")
    rules_df = make_rules_df(spark, RULES)
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert apply_url_rules(pages_df, rules_df.limit(0)).first().verdict == "allow"


def test_unknown_verdict_raises(spark):
    with pytest.raises(PySparkException, match="verdict must be one of"):
        apply_url_rules(
            make_df(spark, [], url="string"),
            make_rules_df(spark, [("com", "/", "maybe")]),
        )


def test_url_verdicts_match_reference_without_shuffling_or_reading_html(
    spark, sample_dir
):
    pages = read_table_rows(sample_dir, "pages", "page_id", "url")
    verdicts_df = url_verdicts(spark, sample_dir)
    assert to_multiset(verdicts_df) == to_multiset(
        [
            (page_id, *reference_verdict(url, URL_RULES, "allow"))
            for page_id, url in pages
        ]
    )
    assert not re.search("Exchange|html", get_physical_plan(verdicts_df))
