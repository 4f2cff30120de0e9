"""Compare corpus queries with reference SQL on the sample data and synthetic edge cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockwright.llm.queries import (
    quality_verdicts,
    texts_without_boilerplate,
    url_verdicts,
)
from tests.comparison import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_DOCS, generate_text
from tests.llm.test_url_filter import URLS


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    boilerplate_docs = [
        (n, f"menu\r\n{generate_text(n, 9 * n)}\n\n\tmenu \n<#>\n<#>")
        for n in range(12)
    ]
    rows = [
        *EDGE_CASE_DOCS,
        *boilerplate_docs,
        (20, "menu"),
        (21, f"{generate_text(1, 9)} x {generate_text(1, 9)}"),
        (22, "a " * 30),
    ]
    ids, texts = zip(*rows)
    sources = [("site", None)[i % 2] for i in range(len(rows))]
    documents = pa.table({"doc_id": ids, "text": texts, "source": sources})
    pq.write_table(documents, data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"page_id": range(len(URLS)), "url": URLS}), data_dir / "pages.parquet"
    )
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", [url_verdicts, texts_without_boilerplate])
def test_query_matches_sql(spark, corpus_dir, query):
    assert_matches_sql(query(spark, corpus_dir), corpus_dir, query.__name__)


def test_quality_counts_match_sql(spark, corpus_dir):
    counts_df = quality_verdicts(spark, corpus_dir).drop("kept", "failed_rules")
    assert_matches_sql(counts_df, corpus_dir, "quality_counts")
