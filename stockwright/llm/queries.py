"""Queries that run the LLM data operators on a directory of ``<table>.parquet`` corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    format_string,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from stockwright.llm.boilerplate import strip_boilerplate
from stockwright.llm.decontamination import find_leaks
from stockwright.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from stockwright.llm.personal_data import DETECTORS, TERM, sanitise
from stockwright.llm.ppm import score_documents
from stockwright.llm.quality import COUNT_COLUMNS, assess_quality
from stockwright.llm.quotations import thread_messages
from stockwright.llm.simhash import find_near_duplicate_groups
from stockwright.llm.token_counts import count_tokens
from stockwright.llm.tokenizing import Encoder, tokenizer_file
from stockwright.llm.url_filter import apply_url_rules

FOLDS, HELD_OUT_FOLD = 7, 2
TOKEN_LIMIT = 1024
END_ID, PAD_ID = 2, 0
COUNTING_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a PPM model trained on six of seven folds.

    A document with a null id belongs to no fold, so it is not held out.
    """
    is_held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    scores = score_documents(read_corpus(spark, data_dir), learn_from=~is_held_out)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``. Pages that match no rule are allowed."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, including spans of terms that would disclose the PII."""
    kinds = [detector.kind for detector in DETECTORS]

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return sanitise(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(kinds), 256).alias("base_sha256"),
        format_spans([*kinds, TERM]).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality thresholds, flagging short or repetitive documents as ``base_failed``."""
    assessed = assess_quality(read_corpus(spark, data_dir).select("doc_id", "text"))
    base_failed = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    passed = col("kept") & ~base_failed
    return assessed.select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        "failed_rules",
    )


def _chunk_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    encoder = Encoder(
        tokenizer_file(PACKING_VOCABULARY, tokenizer_dir), word_by_word=True
    )
    return tokenize_and_chunk(docs, encoder, END_ID)


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return one row of padded token ids for each sequence in ``sequence_layout``."""
    return assemble_sequences(
        pack_chunks(_chunk_documents(docs, tokenizer_dir)), PAD_ID
    )


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign document chunks to training sequences, replacing their token ids with a checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    chunks = _chunk_documents(docs, tokenizer_dir)
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the position of each chunk."""
    return sequence_layout(read_corpus(spark, data_dir), tokenizer_dir)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed ``TOKEN_LIMIT``."""
    encoder = Encoder(
        tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir), word_by_word=True
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    counts = count_tokens(read_corpus(spark, data_dir), encoder)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def threaded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread each conversation's messages into reply order and strip quoted text."""
    return thread_messages(read_corpus(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the best-matching item."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "get(leaks, 0).item_id AS item_id",
        "coalesce(get(leaks, 0).share, 0) AS share",
        "exists(leaks, leak -> leak.answer_found) AS answer_found",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip boilerplate, meaning lines repeated across many pages from the same source."""
    docs = read_corpus(spark, data_dir).select("doc_id", "source", "text")
    return strip_boilerplate(docs, host="source")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    fingerprint_hex = format_string("%016x", "fingerprint").alias("fingerprint")
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex, "component_id")
