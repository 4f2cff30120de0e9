"""Detect documents that contain verbatim or paraphrased benchmark items.

Each document passage is projected into a latent space and compared with the benchmark passages
by cosine similarity. A passage with low similarity can still be a leak through an n-gram or
answer match, so those are also looked up exactly. Every candidate is then verified by word
overlap. The corpus is scanned four times and never shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    floor,
    lit,
    octet_length,
    size,
    sort_array,
)

from stockwright.llm.batches import limit_arrow_batch_size, with_text_columns
from stockwright.llm.columns import exactly, unique_column_name, text_or_empty
from stockwright.llm.latent_index import build_index
from stockwright.llm.passages import (
    PASSAGE_WORDS,
    STRIDE,
    HashedWords,
    hash_words,
    compute_idf_weights,
    hashes_to_term_ids,
)
from stockwright.llm.phrase_index import PhraseIndex
from stockwright.operators.ordered import in_order, running_sum
from stockwright.sources.workspace import stage

LEAKS_TYPE = (
    "array<struct<share: double, run_words: int, answer_found: boolean, item_id: long>>"
)
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "share": pa.float64(),
            "run_words": pa.int32(),
            "answer_found": pa.bool_(),
            "item_id": pa.int64(),
        }
    )
)
ANSWER_SUFFIX_WORDS = 8
_CANDIDATE_BATCH_SIZE = 4096
_SLOT_BITS = 9


class LeakCriteria(NamedTuple):
    """Leak detection thresholds and search size limits.

    Benchmark items are matched in 32-word passages. A passage's *share* is the fraction of its IDF
    weight in its longest common subsequence with a window of the document. A passage is a leak if

    - its share reaches ``min_share`` and the equivalent of ``evidence_words`` words (the whole
      passage if it is shorter), or
    - its share reaches ``min_share_with_answer`` and the document contains the item's answer, or
    - at least ``min_run_words`` consecutive words match.

    The last two rules have full recall. A leak that meets only the first rule is detected if its
    cosine similarity reaches ``min_cosine``.

    Items shorter than ``min_item_words`` are indistinguishable from ordinary text and never match.
    The latent space has ``rank`` dimensions and is fitted on all item and document passages. Items
    are broadcast in shards of up to ``shard_bytes`` plus one item, and each additional shard
    requires another fit and another search.
    """

    min_cosine: float = 0.35
    min_share: float = 0.6
    evidence_words: int = 10
    min_share_with_answer: float = 0.4
    min_run_words: int = 13
    min_item_words: int = 5
    rank: int = 256
    shard_bytes: int = 1 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``, with one leak per matched item, strongest first.

    Each leak has the ``item_id`` and the ``share``, ``run_words`` and ``answer_found`` of the
    item's best-matching passage. ``benchmark`` has an integer ``item_id``, a ``text`` and an
    optional ``answer``, which defaults to the item's last eight words. Case and punctuation are
    ignored. Null and empty texts on either side never match, items with the same id are treated
    as one, and duplicate documents are each checked.
    """
    return _with_leaks(
        docs.select("doc_id", "text"), benchmark, criteria, ["doc_id"], "leaks"
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, preserving the input columns."""
    leaks_col = unique_column_name(docs, "leaks")
    annotated_df = _with_leaks(docs, benchmark, criteria, docs.columns, leaks_col)
    return annotated_df.filter(size(leaks_col) == 0).drop(leaks_col)


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria,
    keep_cols: Sequence[str],
    leaks_col: str,
) -> DataFrame:
    items = _shard_benchmark(benchmark, criteria.shard_bytes)
    shards = sorted(shard for (shard,) in items.select("shard").distinct().collect())
    corpus = docs.select(text_or_empty())
    corpus_bytes = corpus.agg(F.sum(octet_length("text"))).first()[0] or 1

    annotated_df = docs.withColumn(leaks_col, array().cast(LEAKS_TYPE))
    shard_leaks_col = unique_column_name(annotated_df, "more_leaks")
    with limit_arrow_batch_size(docs.sparkSession):
        weights, _ = compute_idf_weights(docs)
        for shard in shards:
            shard_df = items.filter(col("shard") == shard)
            matcher = _ShardMatcher(shard_df, corpus, corpus_bytes, weights, criteria)
            matcher_bc = docs.sparkSession.sparkContext.broadcast(matcher)
            result_df = with_text_columns(
                annotated_df,
                (
                    [*keep_cols, leaks_col]
                    if shard == shards[-1]
                    else annotated_df.columns
                ),
                f"{shard_leaks_col} {LEAKS_TYPE}",
                lambda texts, matcher_bc=matcher_bc: [matcher_bc.value.leaks(texts)],
            )
            result_df = result_df.withColumn(
                leaks_col, sort_array(concat(leaks_col, shard_leaks_col), asc=False)
            ).drop(shard_leaks_col)
            # Materialize the last shard too, or it would run lazily without the batch size limit.
            annotated_df = stage(result_df)
    return annotated_df.select(*map(exactly, keep_cols), leaks_col)


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> DataFrame:
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        lit(0).alias("suite"),
        col("item_id").cast("long"),
        text_or_empty(),
        coalesce(answer.cast("string"), lit("")).alias("answer"),
    ).distinct()
    running_bytes = running_sum("octet_length(text) + octet_length(answer) + 8")
    sized_df = in_order(
        items, ["suite"], ["item_id", "text", "answer"], bytes_so_far=running_bytes
    )
    return stage(sized_df.withColumn("shard", floor(col("bytes_so_far") / shard_bytes)))


class _ShardMatcher:
    """Indexes one benchmark shard and matches texts against it."""

    def __init__(
        self,
        items: DataFrame,
        corpus: DataFrame,
        corpus_bytes: int,
        weights: np.ndarray,
        criteria: LeakCriteria,
    ):
        item_table = items.select("item_id", "text", "answer").toArrow()
        self.criteria = criteria
        self.item_ids = item_table["item_id"].to_pylist()
        words, answer_words = (
            hash_words(item_table[name].combine_chunks()) for name in ("text", "answer")
        )
        self.answers = [
            answer_words.of_text(item_idx).tobytes()
            or words.of_text(item_idx)[-ANSWER_SUFFIX_WORDS:].tobytes()
            for item_idx in range(len(item_table))
        ]
        item_idx, starts = words.passages()
        # Shift each item's last passage back so that it is the same length as the others.
        max_starts = words.starts + np.maximum(words.counts - PASSAGE_WORDS, 0)
        is_long_enough = words.counts[item_idx] >= criteria.min_item_words
        self.item_of = item_idx[is_long_enough]
        self.passages = words.rows(
            np.minimum(starts, max_starts[item_idx])[is_long_enough]
        )
        evidence_share = criteria.evidence_words / np.count_nonzero(
            self.passages, axis=1
        )
        self.needed_share = evidence_share.clip(criteria.min_share, 1)
        self.runs = _index_ngrams(self.passages, criteria.min_run_words)
        self.answer_endings = _index_answer_suffixes(
            [self.answers[item_idx] for item_idx in self.item_of]
        )

        # Cap the corpus's total weight at that of the items so it does not dominate the fit.
        item_bytes = pc.sum(pc.binary_length(item_table["text"])).as_py()
        corpus_weight = min(1.0, item_bytes / corpus_bytes) ** 0.5
        training_df = items.select("text", lit(1.0).alias("emphasis")).union(
            corpus.select("text", lit(corpus_weight))
        )
        self.index = build_index(
            self.passages, training_df, weights, criteria.rank, corpus_bytes
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        criteria, words = self.criteria, hash_words(texts)
        leaks_by_text: list[dict] = [{} for _ in range(len(texts))]
        has_answer: dict[tuple[int, int], bool] = {}
        for text_idx, benchmark_idx, share, run_length in self._alike(words):
            item_idx = self.item_of[benchmark_idx]
            if (text_idx, item_idx) not in has_answer:
                has_answer[text_idx, item_idx] = (
                    self.answers[item_idx] in words.of_text(text_idx).tobytes()
                )
            if (
                share >= self.needed_share[benchmark_idx]
                or run_length >= criteria.min_run_words
                or (
                    has_answer[text_idx, item_idx]
                    and share >= criteria.min_share_with_answer
                )
            ):
                leak = (
                    share,
                    run_length,
                    has_answer[text_idx, item_idx],
                    self.item_ids[item_idx],
                )
                best_leak = leaks_by_text[text_idx].setdefault(leak[-1], leak)
                leaks_by_text[text_idx][leak[-1]] = max(
                    best_leak, leak, key=lambda x: x[:-1]
                )
        return pa.array(
            [list(leaks.values()) for leaks in leaks_by_text], _LEAKS_ARROW_TYPE
        )

    def _alike(self, words: HashedWords) -> Iterator[tuple[int, int, float, int]]:
        """Score the candidates that could satisfy a leak rule.

        Yields the text index, benchmark passage index, share and run length of each.
        """
        criteria = self.criteria
        min_share = min(criteria.min_share, criteria.min_share_with_answer)
        text_indices, starts = words.passages()
        candidates = chain(
            self.index.search(words, starts, criteria.min_cosine),
            self._sharing_a_run(words, starts),
            self._beside_an_answer(words, text_indices),
        )
        for passage_idx, benchmark_idx in _rebatch_candidates(candidates):
            windows = words.rows(
                starts[passage_idx] - STRIDE, PASSAGE_WORDS + 2 * STRIDE
            )
            benchmark_passages = self.passages[benchmark_idx]
            weights = self.index.weights[hashes_to_term_ids(benchmark_passages)]
            pair_idx = np.flatnonzero(
                _prefilter_candidates(
                    benchmark_passages,
                    weights,
                    windows,
                    min_share,
                    criteria.min_run_words,
                )
            )
            if len(pair_idx):
                share, run_length = compute_word_overlap(
                    benchmark_passages[pair_idx], weights[pair_idx], windows[pair_idx]
                )
                columns = (
                    text_indices[passage_idx[pair_idx]],
                    benchmark_idx[pair_idx],
                    share,
                    run_length,
                )
                yield from zip(*(column.tolist() for column in columns))

    def _sharing_a_run(
        self, words: HashedWords, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of candidate pairs where a benchmark n-gram starts in a document passage."""
        for passage_idx, benchmark_indices in self.runs.search(words, starts):
            yield np.full(len(benchmark_indices), passage_idx), benchmark_indices

    def _beside_an_answer(
        self, words: HashedWords, text_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of candidate pairs from answer matches.

        All passages of a text are paired with a benchmark passage if the text contains its answer
        suffix and enough of its words.
        """
        min_share = self.criteria.min_share_with_answer - 1e-6
        for text_idx, benchmark_indices in self.answer_endings.search(
            words, words.starts
        ):
            passage_indices = np.arange(
                *np.searchsorted(text_indices, [text_idx, text_idx + 1])
            )
            benchmark_passages = self.passages[benchmark_indices]
            weights = self.index.weights[hashes_to_term_ids(benchmark_passages)]
            matched_weight = (
                np.isin(benchmark_passages, words.of_text(text_idx)) * weights
            ).sum(axis=1)
            for benchmark_idx in benchmark_indices[
                matched_weight >= min_share * weights.sum(axis=1)
            ]:
                yield passage_indices, np.full(len(passage_indices), benchmark_idx)


def _index_ngrams(passages: np.ndarray, n: int) -> PhraseIndex:
    """Index all word n-grams in each passage."""
    passage_idx, starts = np.nonzero(passages[:, n - 1 :])
    return PhraseIndex(
        passages[passage_idx[:, None], starts[:, None] + np.arange(n)], passage_idx
    )


def _index_answer_suffixes(answers: Sequence[bytes]) -> PhraseIndex:
    """Index each answer's suffix, which limits the number of distinct phrase lengths to search."""
    suffixes = np.zeros((len(answers), ANSWER_SUFFIX_WORDS), np.uint64)
    for suffix, answer in zip(suffixes, answers):
        word_hashes = np.frombuffer(answer, np.uint64)[-ANSWER_SUFFIX_WORDS:]
        suffix[: len(word_hashes)] = word_hashes
    return PhraseIndex(suffixes, np.arange(len(answers)))


def _prefilter_candidates(
    passages: np.ndarray,
    weights: np.ndarray,
    windows: np.ndarray,
    min_share: float,
    min_run: int,
) -> np.ndarray:
    """Return a mask of pairs that could reach ``min_share`` or ``min_run``, ignoring word order.

    Only a few hash bits are compared, so false positives are possible but false negatives are not.
    """
    pair_idx = np.arange(len(passages))[:, None]
    bitmap = np.zeros((len(passages), 1 << _SLOT_BITS), bool)
    bitmap[pair_idx, (windows >> 64 - _SLOT_BITS).view(np.int64)] = True
    is_present = bitmap[pair_idx, (passages >> 64 - _SLOT_BITS).view(np.int64)] & (
        passages != 0
    )
    prefix_sums = np.cumulative_sum(
        is_present, axis=1, dtype=np.int8, include_initial=True
    )
    has_run = (prefix_sums[:, min_run:] - prefix_sums[:, :-min_run] == min_run).any(
        axis=1
    )
    return has_run | (
        (is_present * weights).sum(axis=1) >= (min_share - 1e-6) * weights.sum(axis=1)
    )


def _rebatch_candidates(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Regroup candidate pairs into batches of at most ``_CANDIDATE_BATCH_SIZE``."""
    buffer = np.empty((2, 0), np.int64)
    for block in blocks:
        buffer = np.hstack([buffer, block])
        while buffer.shape[1] >= _CANDIDATE_BATCH_SIZE:
            batch, buffer = np.hsplit(buffer, [_CANDIDATE_BATCH_SIZE])
            yield batch
    yield buffer


def compute_word_overlap(
    passages: np.ndarray, weights: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the overlap between paired rows of word hashes, vectorized across all pairs.

    Returns the fraction of each passage's weight in its maximum-weight common subsequence with
    the paired window, and the length of their longest common run of consecutive words.
    """
    windows = np.ascontiguousarray(windows.T)
    lcs_weights = np.zeros((len(windows) + 1, len(passages)), np.float32)
    run_lengths = np.zeros(lcs_weights.shape, np.uint8)
    total_weight = lcs_weights[0].copy()
    longest_run = run_lengths[0].copy()
    for word, weight in zip(
        np.ascontiguousarray(passages.T), np.ascontiguousarray(weights.T)
    ):
        is_match = (windows == word) & (word != 0)
        np.maximum(
            lcs_weights[1:], lcs_weights[:-1] + is_match * weight, out=lcs_weights[1:]
        )
        for previous_row, current_row in zip(lcs_weights, lcs_weights[1:]):
            np.maximum(previous_row, current_row, out=current_row)
        run_lengths[1:] = (run_lengths[:-1] + 1) * is_match
        longest_run = np.maximum(longest_run, run_lengths.max(axis=0))
        total_weight += weight
    return lcs_weights[-1] / total_weight, longest_run
