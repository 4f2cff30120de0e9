"""Test the corpus pipeline on a synthetic corpus that exercises every filtering stage."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, publish, remove_benchmark_leaks, run
from stockwright.llm.batches import SLICE_BYTES
from stockwright.llm.latent_index import build_index
from stockwright.llm.queries import read_corpus, sequence_layout
from stockwright.sources.workspace import stage
from tests.comparison import to_multiset, get_physical_plan
from tests.llm.corpora import EDGE_CASE_DOCS, generate_text, with_clashing_columns

CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
BENCHMARK_ITEM = generate_text(999, 30)
FOOTER = generate_text(998, 25)


def write_corpus(data_dir, rows: list[tuple]) -> str:
    records = [
        dict(zip(CORPUS_SCHEMA.names, (n, text, None, source, None)))
        for n, text, source in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, CORPUS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = [(n, f"{generate_text(n, 100)}\n{FOOTER}", "site") for n in range(10)] + [
        (20, "too short", "site"),
        (21, None, None),
        (30, FOOTER, "site"),
        (40, generate_text(3, 100), "mirror"),
        (50, f"{generate_text(50, 80)} {BENCHMARK_ITEM}", "site"),
        *[(60, generate_text(60, 9000), None)] * 2,
    ]
    data_dir = write_corpus(tmp_path, rows)
    docs, ids_per_stage = read_corpus(spark, data_dir), []
    for _, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, data_dir))
        assert docs.dtypes == read_corpus(spark, data_dir).dtypes
        ids_per_stage.append(
            sorted(row.doc_id for row in docs.filter("doc_id >= 10").collect())
        )
    assert ids_per_stage == [[30, 40, 50, 60, 60], [40, 50, 60, 60], [50, 60], [60]]
    expected = [
        (n, generate_text(n, 100), len(generate_text(n, 100))) for n in range(10)
    ]
    assert to_multiset(
        docs.filter("doc_id < 10").select("doc_id", "text", "n_chars")
    ) == to_multiset(expected)
    chunks = run(spark, data_dir)
    assert to_multiset(chunks) == to_multiset(STAGES[-1][1](spark, docs, data_dir))
    assert {row.doc_id for row in chunks.collect()} == {*range(10), 60}


@pytest.mark.parametrize(
    ("apply", "rows_left"), list(zip(dict(STAGES).values(), (0, 10, 6, 10, 10)))
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, apply, rows_left):
    data_dir = write_corpus(tmp_path, [(*row, None) for row in EDGE_CASE_DOCS])
    docs = with_clashing_columns(read_corpus(spark, data_dir))
    result = stage(apply(spark, docs, data_dir))
    assert result.count() == rows_left
    assert result.columns == docs.columns or apply is STAGES[-1][1]


def test_decontamination_fits_index_on_all_documents(spark, tmp_path, monkeypatch):
    def spy_build_index(items, training_df, *args):
        training_texts.extend(row.text for row in training_df.collect())
        return build_index(items, training_df, *args)

    training_texts = []
    texts = [
        f"{generate_text(0, 20)} {BENCHMARK_ITEM}",
        *(generate_text(n, 20) for n in range(1000, 2500)),
    ]
    data_dir = write_corpus(tmp_path, [(n, text, None) for n, text in enumerate(texts)])
    monkeypatch.setattr("stockwright.llm.decontamination.build_index", spy_build_index)
    decontaminated_df = remove_benchmark_leaks(
        spark, read_corpus(spark, data_dir), data_dir
    )
    assert to_multiset(training_texts) == to_multiset([BENCHMARK_ITEM, *texts])
    assert sorted(row.doc_id for row in decontaminated_df.collect()) == list(
        range(1, len(texts))
    )


@pytest.mark.parametrize(
    "name", ["simhash_near_dedup", "benchmark_decontamination", "packing"]
)
def test_all_text_is_sent_to_python_in_bounded_arrow_batches(
    spark, tmp_path, monkeypatch, name
):
    def record_batch_size(batch):
        bytes_received.add(batch.nbytes)
        oversized_batches.add(batch.nbytes > 1.1 * SLICE_BYTES)
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    texts = [f"{generate_text(n, 50)} " * 60 for n in range(300)]
    data_dir = write_corpus(tmp_path, [(n, text, None) for n, text in enumerate(texts)])
    docs = read_corpus(spark, data_dir)
    original_conf = spark.conf.getAll
    bytes_received, oversized_batches = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    map_in_arrow = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    result = dict(STAGES)[name](spark, docs, data_dir)
    assert {row.doc_id for row in result.collect()} == set(range(len(texts)))
    assert bytes_received.value >= sum(map(len, texts)) > 2 * SLICE_BYTES
    assert oversized_batches.value == 0
    assert spark.conf.getAll == original_conf


def test_decontamination_searches_without_shuffle(spark, tmp_path, monkeypatch):
    def spy_stage(df):
        if "doc_id" in df.columns:
            plans.append(get_physical_plan(df))
        return stage(df)

    plans = []
    data_dir = write_corpus(tmp_path, [(1, BENCHMARK_ITEM, None), (2, FOOTER, None)])
    monkeypatch.setattr("stockwright.llm.decontamination.stage", spy_stage)
    decontaminated_df = spy_stage(
        remove_benchmark_leaks(spark, read_corpus(spark, data_dir), data_dir)
    )
    assert [row.doc_id for row in decontaminated_df.collect()] == [2]
    assert "MapInArrow" in plans[0] and not any("Exchange" in plan for plan in plans)


def test_handles_empty_corpus(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path, [])).isEmpty()


def test_publish_resumes_after_interruption_and_reruns_on_changed_input(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    rows = [(n, generate_text(n % 5, 700), "site") for n in range(6)] + [
        (9, "too short", "site")
    ]
    data_dir = write_corpus(tmp_path, rows)
    output_dir = str(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("corpus_pipeline.drop_leaks", interrupt)
        publish(spark, data_dir, output_dir)
    monkeypatch.setattr("corpus_pipeline.keep_quality", interrupt)
    *filtered_dfs, sequences = (
        table.read() for table in publish(spark, data_dir, output_dir).values()
    )
    assert [docs.count() for docs in filtered_dfs] == [6, 6, 5, 5]

    ids = {row.sequence_id: row.ids for row in sequences.collect()}
    chunks = sequence_layout(filtered_dfs[-1]).collect()
    assert {chunk.sequence_id for chunk in chunks} == ids.keys() != set()
    for chunk in chunks:
        chunk_bytes = ids[chunk.sequence_id][
            4 * chunk.offset : 4 * (chunk.offset + chunk.length)
        ]
        assert zlib.crc32(chunk_bytes) == chunk.ids_crc32

    with pytest.raises(InterruptedError):
        publish(spark, write_corpus(tmp_path, rows[1:]), output_dir)
