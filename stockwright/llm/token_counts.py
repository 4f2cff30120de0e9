"""Exact token counts for texts of any length, computed by aligning overlapping chunks.

A tokenizer first pre-tokenizes text into words, scanning left to right with no lookbehind, and
then encodes each word independently. Consider two overlapping chunks, where the first has the same
word boundaries as the full text. If both start a word at the same offset, further from their edges
than the pre-tokenizer's lookahead, then the second also matches the full text from that offset on.
The first chunk of a text is always aligned, so by induction every merge is exact.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    every,
    isnotnull,
    lag,
    lit,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    when,
)

from stockwright.llm.batches import slice_batches, with_text_columns
from stockwright.llm.columns import text_or_empty
from stockwright.llm.tokenizing import ID_TYPE, Encoder
from stockwright.operators.joins import union_by_name
from stockwright.sources.workspace import stage

WIDENING_FACTOR = 8
_BOUNDARIES_ARROW_TYPE = pa.map_(pa.int64(), pa.int64())


def count_tokens(
    docs: DataFrame,
    encoder: Encoder,
    chunk_chars: int = 65_536,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` (chunks merged) for each row.

    The count is the same as encoding the full text at once. Texts that fit in one chunk are
    counted without a shuffle; chunks of longer texts are distributed across the cluster. If two
    chunks share no stable boundary, e.g. inside a very long word, the text is retried with eight
    times the overlap. Null text is treated as empty, and duplicate rows are counted separately.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be between 1 and chunk_chars")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    texts = docs.select("doc_id", text_or_empty()).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    fits_in_chunk = col("n_bytes") <= chunk_chars

    def count_unchunked(texts: pa.Array) -> list[pa.Array]:
        return [
            pc.divide(
                pc.binary_length(broadcast_encoder.value.encode(texts)),
                ID_TYPE.itemsize,
            )
        ]

    short_doc_counts = with_text_columns(
        texts.filter(fits_in_chunk),
        ["doc_id", "n_bytes"],
        "n_tokens long",
        count_unchunked,
    )
    results = [short_doc_counts.withColumn("n_chunks", lit(1).cast("long"))]
    pending = long_docs = stage(
        texts.filter(~fits_in_chunk).withColumn("row", monotonically_increasing_id())
    )
    while not pending.isEmpty():
        stride = max(chunk_chars, overlap_chars)
        chunks = _split_overlapping_chunks(pending, stride, overlap_chars)
        merged = stage(
            _merge_chunk_counts(
                _encode_chunks(chunks, broadcast_encoder, stride, overlap_chars)
            )
        )
        results.append(
            long_docs.join(merged.filter("aligned"), "row").select(results[0].columns)
        )
        pending = long_docs.join(merged.filter("NOT aligned"), "row", "semi")
        overlap_chars *= WIDENING_FACTOR
    return union_by_name(results)


def _split_overlapping_chunks(docs: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into chunks that start every ``stride`` characters and overlap by ``overlap``."""

    def split_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "row": row_id,
                        "start": start,
                        "text": text[start : start + stride + overlap],
                    }
                    for row_id, text in zip(
                        batch["row"].to_pylist(), batch["text"].to_pylist()
                    )
                    for start in range(0, max(len(text) - overlap, 1), stride)
                ]
            )

    chunks = docs.select("row", "text").mapInArrow(
        split_texts, "row long, start long, text string"
    )
    # Pin the partition count: encoding costs far more per byte than AQE assumes when coalescing.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks.repartition(num_partitions, "row", "start")


def _encode_chunks(
    chunks: DataFrame, encoder: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and stable word boundaries, keyed by offset in the overlap.

    ``head`` maps each boundary in the leading overlap to the number of tokens before it. ``tail``
    maps each boundary in the trailing overlap to the number of tokens after it.
    """

    def find_boundaries(text: str) -> tuple[int, dict[int, int], dict[int, int]]:
        encoding = encoder.value.tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        stable_range = range(encoder.value.reach, overlap - encoder.value.reach)
        head, tail = {}, {}
        for token_idx, (offset, _) in enumerate(encoding.offsets):
            if token_idx and word_ids[token_idx] != word_ids[token_idx - 1]:
                if offset in stable_range:
                    head[offset] = token_idx
                elif offset - stride in stable_range:
                    tail[offset - stride] = len(word_ids) - token_idx
        return len(word_ids), head, tail

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        counts, heads, tails = zip(*map(find_boundaries, texts.to_pylist()))
        return [
            pa.array(counts),
            pa.array(heads, _BOUNDARIES_ARROW_TYPE),
            pa.array(tails, _BOUNDARIES_ARROW_TYPE),
        ]

    schema = "tokens long, head map<long, long>, tail map<long, long>"
    return with_text_columns(chunks, ["row", "start"], schema, encode_batch)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum the chunk token counts for each text, subtracting tokens double-counted in overlaps."""
    prev_tail = lag("tail").over(Window.partitionBy("row").orderBy("start"))
    boundary = array_min(array_intersect(map_keys("before"), map_keys("head")))
    overcount = when(col("start") == 0, 0).otherwise(
        col("before")[boundary] + col("head")[boundary]
    )
    return (
        chunks.withColumn("before", prev_tail)
        .withColumn("surplus", overcount)
        .groupBy("row")
        .agg(
            F.sum(col("tokens") - col("surplus")).alias("n_tokens"),
            count("*").alias("n_chunks"),
            every(isnotnull("surplus")).alias("aligned"),
        )
    )
