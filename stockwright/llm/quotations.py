"""Reconstruct reply threads from quoted text and strip the quotes from each message."""

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stockwright.llm.batches import with_text_columns
from stockwright.llm.tree_order import depth_first_order
from stockwright.operators.joins import lookup_join
from stockwright.operators.ordered import in_order, lag, running_sum
from stockwright.sources.workspace import stage

QUOTE_PREFIX = re.compile(r" {0,3}(?:>[ \t]*)+")
# "... wrote:" in English, German, French and Spanish.
ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|schrieb\b[^:]{0,80}|a écrit|escribió) ?:\s*$"
)
# The separator that email clients put above an unprefixed quoted message, in the same languages.
ORIGINAL_MESSAGE_SEPARATOR = re.compile(
    r"--+ ?(?:Original Message|Ursprüngliche Nachricht|Message d'origine|Mensaje original) ?--",
    re.IGNORECASE,
)
HEADER_FIELD = re.compile(r"[\w-]+\s?:(?:\s|$)")
CODE_FENCE = "```"
SENTENCE_END = re.compile(r"[.!?] |[。！？]")

_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct({"level": pa.int32(), "digest": pa.int64(), "chars": pa.int32()})
)


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and its content without the ``>`` prefix.

    Text after an "Original Message" separator is one level deeper, even without a prefix. The
    separator and the email headers below it are dropped, as are attribution lines such as
    "Kim wrote:" that introduce a deeper quote. None of these rules apply in fenced code blocks.
    """
    lines: list[tuple[int, str]] = []
    last_nonblank_idx = None
    for level, content in _iter_quote_levels(text):
        if content.strip():
            if last_nonblank_idx is not None:
                prev_level, prev_content = lines[last_nonblank_idx]
                if level > prev_level and ATTRIBUTION.search(prev_content):
                    del lines[last_nonblank_idx:]
            last_nonblank_idx = len(lines)
        lines.append((level, content))
    return lines


def _iter_quote_levels(text: str) -> Iterator[tuple[int, str]]:
    # Stack of prefix depths, one for each open "Original Message" block.
    separator_depths: list[int] = []
    in_code = in_header = False
    for line in text.split("\n"):
        prefix = None if in_code else QUOTE_PREFIX.match(line)
        prefix_depth, content = (
            (prefix[0].count(">"), line[prefix.end() :]) if prefix else (0, line)
        )
        if line.count(CODE_FENCE) == 1 and line.lstrip().startswith(CODE_FENCE):
            in_code = not in_code
        while separator_depths and separator_depths[-1] > prefix_depth:
            separator_depths.pop()
            in_header = False
        if not in_code and ORIGINAL_MESSAGE_SEPARATOR.match(content):
            separator_depths.append(prefix_depth)
            in_header = True
        elif not (in_header and HEADER_FIELD.match(content)):
            in_header = False
            yield prefix_depth + len(separator_depths), content


def _hash_sentences(lines: list[tuple[int, str]]) -> Iterator[tuple[int, int, int]]:
    """Yield (level, digest, length) per sentence, ignoring case, spacing and final punctuation.

    Sentences are extracted both across line breaks, to match rewrapped quotes, and within
    single lines, to match quotes of individual list items.
    """
    for level, group in groupby(lines, itemgetter(0)):
        normalised = [
            " ".join(words) for _, line in group if (words := line.casefold().split())
        ]
        sentences = {
            sentence.strip(" .!?")
            for segment in {" ".join(normalised), *normalised}
            for sentence in SENTENCE_END.split(segment)
        }
        for sentence in sentences - {""}:
            yield level, xxh64_intdigest(sentence.encode()) >> 1, len(sentence)


def _parse_messages(texts: pa.Array) -> list[pa.Array]:
    parsed = [parse_quote_levels(text) for text in texts.to_pylist()]
    unquoted = [
        "\n".join(line for level, line in lines if not level).strip("\r\n")
        for lines in parsed
    ]
    passages = [list(_hash_sentences(lines)) for lines in parsed]
    return [pa.array(unquoted, pa.string()), pa.array(passages, _PASSAGES_ARROW_TYPE)]


def thread_messages(messages: DataFrame) -> DataFrame:
    """Thread messages (``conv_id``, ``turn``, ``role``, ``text``) and strip their quoted text.

    A quoted passage is traced to the first earlier message in the conversation that contains it
    unquoted. A message's parent is the source of the most text at its outermost traceable quote
    level, with ties going to the latest source. Without a traceable quote, the parent is the
    previous message. Adds these columns:

    - ``position``, the zero-based depth-first position in the reply tree, and ``depth``;
    - ``parent_turn``, and the ``quote_level`` that identified it (null if no quote did);
    - ``n_quoted`` and ``n_traced`` passage counts. Untraced quotes are stripped as well.

    Message order is defined by turn (nulls first), then role and text hash. Duplicate rows are
    separate messages, and rows with a null ``conv_id`` form one conversation. Null or quote-only
    text becomes an empty string. A conversation does not need to fit in a single task.
    """
    sort_cols = ["conv_id", "turn", "role", "tiebreak"]
    schema = "text string, passages array<struct<level: int, digest: long, chars: int>>"
    parsed = with_text_columns(
        messages.select(
            "conv_id", "turn", "role", "text", xxhash64("text").alias("tiebreak")
        ),
        sort_cols,
        schema,
        _parse_messages,
    )
    parsed = stage(parsed.withColumn("row", monotonically_increasing_id()))
    numbered = stage(
        in_order(
            parsed.select(*sort_cols, "row", lit(0).alias("corpus")),
            ["corpus"],
            [*sort_cols, "row"],
            node=running_sum("1"),
            before=lag("struct(conv_id, turn)"),
        ).select("row", "conv_id", "turn", "node", "before")
    )
    quoted_parents = _find_quoted_parents(
        numbered.join(parsed.select("row", "passages"), "row")
    )
    has_previous = "before IS NOT NULL AND before.conv_id <=> conv_id"
    forest = stage(
        numbered.join(quoted_parents, "node", "left").selectExpr(
            "row",
            "node",
            f"coalesce(source, if({has_previous}, node - 1, NULL)) AS parent",
            f"CASE WHEN source IS NOT NULL THEN source_turn WHEN {has_previous} THEN before.turn END"
            " AS parent_turn",
            "quote_level",
            "coalesce(n_traced, 0) AS n_traced",
        )
    )
    return parsed.join(
        forest.join(depth_first_order(forest), "node"), "row"
    ).selectExpr(
        "conv_id",
        "position",
        "turn",
        "role",
        "text",
        "parent_turn",
        "depth",
        "quote_level",
        "bigint(size(filter(passages.level, level -> level > 0))) AS n_quoted",
        "n_traced",
    )


def _find_quoted_parents(messages: DataFrame) -> DataFrame:
    """Return the parent message (``source``) of each ``node`` that has a traceable quote."""
    passages = messages.select(
        "conv_id", "node", "turn", inline("passages")
    ).withColumn("digest", xxhash64("conv_id", "digest"))
    # Keep one row per passage so that frequently repeated sentences cause no join fan-out.
    originals = (
        passages.filter("level = 0")
        .groupBy("digest")
        .agg(F.min("node").alias("source"), min_by("turn", "node").alias("source_turn"))
    )
    candidates = (
        lookup_join(passages.filter("level > 0"), originals, ["digest"], "inner")
        .filter("source < node")
        .groupBy("node", "level", "source", "source_turn")
        .agg(F.sum("chars").alias("chars"), count("*").alias("traced"))
    )
    ranking_key = struct(
        (-col("level")).alias("outer"), "chars", "source", "source_turn"
    )
    return (
        candidates.groupBy("node")
        .agg(F.max(ranking_key).alias("best"), F.sum("traced").alias("n_traced"))
        .selectExpr(
            "node",
            "best.source",
            "best.source_turn",
            "-best.outer AS quote_level",
            "n_traced",
        )
    )


def build_transcripts(threaded: DataFrame, messages_per_part: int = 64) -> DataFrame:
    """Group ``thread_messages`` output into a ``messages`` array per ``conv_id`` and ``part``.

    Each message has ``role`` and ``content``. Long conversations are split into multiple parts.
    """
    part = floor(col("position") / messages_per_part).alias("part")
    message = struct("role", col("text").alias("content")).alias("message")
    sorted_messages = sort_array(collect_list(struct("position", message)))
    return threaded.groupBy("conv_id", part).agg(
        sorted_messages["message"].alias("messages")
    )
