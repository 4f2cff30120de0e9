"""Score texts using prediction by partial matching (Cleary and Witten 1984, Moffat 1990).

The context trie is stored as one table per depth, so it scales with the corpus without pruning.
Each row is an n-gram: a context and the next byte, packed into an integer with the oldest byte
least significant. Shifting that byte out gives the parent node. A node has at most 256 rows and
256 children, which bounds every window and join over the trie.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    log10,
    shiftright,
    when,
)

from stockwright.llm.batches import read_uint64_at_offsets, sizes_to_offsets
from stockwright.llm.columns import text_or_empty
from stockwright.llm.units import UnitModel, count_units, sum_unit_values
from stockwright.session import run_concurrently
from stockwright.sources.workspace import stage

ALPHABET_SIZE = 256
MAX_ORDER = 6
# This byte never occurs in UTF-8. It is the end-of-text marker and pads the initial context.
BOUNDARY = b"\xff"


def score_documents(
    docs: DataFrame, learn_from: Column, order: int = 4, broadcast_units: int = 400_000
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true, then score the full text of every row.

    ASCII letters are lower-cased first. Each output row has ``doc_id`` and:

    - ``score``: log10 probability of the bytes and end marker under a PPM model with contexts of
      up to ``order`` bytes, escape method C and full exclusion; ``bits_per_byte`` is the
      equivalent code length, counting the end marker as a byte;
    - ``base_score``: log10 probability under a baseline word unigram model with add-one
      smoothing, along with ``n_tokens`` (words plus the end marker), ``n_known`` (those seen in
      training) and ``train_tokens``.

    Null text is treated as empty, so only its end marker is scored. Duplicate rows are trained on
    and scored individually. With no training data, every byte costs eight bits.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    is_train = coalesce(learn_from, lit(False)).alias("learn")
    texts = docs.select("doc_id", text_or_empty(), is_train)
    byte_model, (word_model, train_tokens) = run_concurrently(
        docs.sparkSession,
        partial(_train_byte_model, texts, order),
        partial(_train_word_model, texts),
    )
    return sum_unit_values(texts, [byte_model, word_model], broadcast_units).select(
        "doc_id",
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        expr("-score * log2(10) / n_symbols").alias("bits_per_byte"),
    )


def _train_byte_model(texts: DataFrame, order: int) -> UnitModel:
    split = partial(_extract_ngrams, order=order)
    nodes = _build_trie_level(stage(count_units(texts, split, "long")), order)
    score = _predict("learned", col("total"), col("kinds"), "after_escape")
    table = nodes.select(
        "unit", "occurrences", score.alias("score"), lit(1).alias("n_symbols")
    )
    return UnitModel(split, stage(table))


def _extract_ngrams(texts: pa.Array, order: int) -> pa.ListArray:
    lowered = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    arrays = [
        read_uint64_at_offsets(BOUNDARY * order + text + BOUNDARY)[: len(text) + 1]
        for text in lowered
    ]
    ngrams = np.concatenate(arrays).view(np.int64)
    ngrams &= ALPHABET_SIZE ** (order + 1) - 1
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(arr) for arr in arrays]), ngrams
    )


def _build_trie_level(ngrams: DataFrame, order: int) -> DataFrame:
    """Add each n-gram's node ``total``, distinct byte count (``kinds``) and ``after_escape``.

    ``after_escape`` is the log probability that lower-order contexts assign to a byte unseen at
    this node, excluding the bytes the node has seen. Those include the bytes seen in all longer
    contexts, so the value does not depend on the depth at which the escapes began.
    """
    node_window = Window.partitionBy(col("unit") % ALPHABET_SIZE**order)
    seen = col("learned") > 0
    counts = {
        "total": F.sum("learned").over(node_window),
        "kinds": count_if(seen).over(node_window),
    }
    if order == 0:
        nodes = ngrams.withColumns(counts)
        backoff_log_prob = -log10(ALPHABET_SIZE - col("kinds"))
    else:
        suffix = shiftright("unit", 8)
        suffix_counts = ngrams.groupBy(suffix.alias("unit")).agg(
            F.sum("learned").alias("learned")
        )
        parents = _build_trie_level(suffix_counts, order - 1)
        parents = parents.toDF(*(f"parent_{name}" for name in parents.columns))
        counts["excluded"] = F.sum(when(seen, col("parent_learned")).otherwise(0)).over(
            node_window
        )
        nodes = ngrams.join(parents, suffix == col("parent_unit")).withColumns(counts)
        backoff_log_prob = _predict(
            "parent_learned",
            col("parent_total") - col("excluded"),
            col("parent_kinds") - col("kinds"),
            "parent_after_escape",
        )
    return nodes.select(
        *ngrams.columns,
        "total",
        "kinds",
        when(~seen, backoff_log_prob).alias("after_escape"),
    )


def _predict(
    count_col: str, total: Column, n_distinct: Column, backoff_col: str
) -> Column:
    """Return the log10 probability of a byte under PPM escape method C.

    The escape count is the number of distinct bytes. Escaping costs nothing when there are none.
    """
    return (
        when(col(count_col) > 0, log10(col(count_col) / (total + n_distinct)))
        .when(
            n_distinct > 0, log10(n_distinct / (total + n_distinct)) + col(backoff_col)
        )
        .otherwise(col(backoff_col))
    )


def _train_word_model(texts: DataFrame) -> tuple[UnitModel, int]:
    counts = stage(count_units(texts, _split_words, "string"))
    train_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(learned), 0)", "count_if(learned > 0)"
    ).first()
    table = counts.select(
        "unit",
        "occurrences",
        lit(1).alias("n_tokens"),
        (col("learned") > 0).cast("int").alias("n_known"),
        log10((col("learned") + 1) / (train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )
    return UnitModel(_split_words, table), train_tokens


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, followed by an empty string as the end marker."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
