"""Test quote-based threading on example threads and random trees. All messages are synthetic."""

import random
import textwrap
from collections import defaultdict

import pytest

from stockwright.llm.queries import threaded_conversations
from stockwright.llm.quotations import (
    parse_quote_levels,
    thread_messages,
    build_transcripts,
)
from stockwright.sources.workspace import stage
from tests.comparison import to_multiset, to_tuples
from tests.conftest import settings
from tests.llm.corpora import (
    make_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

QUOTED_MESSAGE_HEADER = "-----Original Message-----\r\nFrom: Kim\r\nSubject:"


def messages(spark, rows):
    return make_df(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )


@pytest.mark.parametrize(
    ("text", "lines"),
    [
        ("> a\n>> b\n > > >c\nd > e", [(1, "a"), (2, "b"), (3, "c"), (0, "d > e")]),
        ("On Monday, Kim wrote:\n\n> Am 3. Mai schrieb Lee:\n> > a", [(2, "a")]),
        ("Kim wrote:\na poem", [(0, "Kim wrote:"), (0, "a poem")]),
        ("```\n>>> 1\n```\n> a", [(0, "```"), (0, ">>> 1"), (0, "```"), (1, "a")]),
        (
            f"a\n{QUOTED_MESSAGE_HEADER}\nb\n> c\n{QUOTED_MESSAGE_HEADER}\nd",
            [(0, "a"), (1, "b"), (2, "c"), (2, "d")],
        ),
        (f"{QUOTED_MESSAGE_HEADER}\n\nNote: a", [(1, ""), (1, "Note: a")]),
        (
            "> a\n> --Mensaje original--\n> De: Kim\n> b\nPS: c",
            [(1, "a"), (2, "b"), (0, "PS: c")],
        ),
        (
            "```\n--Original Message--\na",
            [(0, "```"), (0, "--Original Message--"), (0, "a")],
        ),
    ],
)
def test_parses_quote_levels(text, lines):
    assert parse_quote_levels(text) == lines


def test_threads_example_conversation_with_edge_case_rows(spark):
    rows = [
        (1, 0, "ann", "Where do we meet? I can bring the maps."),
        (1, 1, "bob", "Ann wrote:\n> WHERE do\n> we meet?\n\nAt the old mill."),
        (1, 2, "cy", "> I can bring the maps.\nPlease do."),
        (1, 3, "ann", "> > Where do we meet?\n> At the old mill.\nToo far."),
        (1, 4, "dee", "> A message that was lost.\n>> Please do.\nAgreed."),
        (1, 5, "bob", "No quote here."),
        (1, 6, "cy", "> Too far.\n> Agreed.\n> Said only later."),
        (1, 7, "ann", "Said only later."),
        (2, 0, "eve", "> At the old mill.\nAnother conversation."),
        (None, None, None, None),
        (None, 4, "x", "same"),
        (None, 4, "x", "same"),
        (3, 0, "x", "Long. " * 100_000),
    ]
    threaded_df = stage(thread_messages(with_clashing_columns(messages(spark, rows))))
    # Columns: conversation, position, turn, role, text, parent, depth, quote level, quoted, traced.
    assert to_tuples(threaded_df.orderBy("conv_id", "position")) == [
        (None, 0, None, None, "", None, 0, None, 0, 0),
        (None, 1, 4, "x", "same", None, 1, None, 0, 0),
        (None, 2, 4, "x", "same", 4, 2, None, 0, 0),
        (1, 0, 0, "ann", rows[0][3], None, 0, None, 0, 0),
        (1, 1, 1, "bob", "At the old mill.", 0, 1, 1, 3, 1),
        (1, 2, 3, "ann", "Too far.", 1, 2, 1, 2, 2),
        (1, 3, 6, "cy", "", 3, 3, 1, 3, 2),
        (1, 4, 7, "ann", "Said only later.", 6, 4, None, 0, 0),
        (1, 5, 2, "cy", "Please do.", 0, 1, 1, 1, 1),
        (1, 6, 4, "dee", "Agreed.", 2, 2, 2, 2, 1),
        (1, 7, 5, "bob", "No quote here.", 4, 3, None, 0, 0),
        (2, 0, 0, "eve", "Another conversation.", None, 0, None, 1, 0),
        (3, 0, 0, "x", rows[-1][3], None, 0, None, 0, 0),
    ]
    parts = (
        build_transcripts(threaded_df, 3)
        .filter("conv_id = 1")
        .orderBy("part")
        .collect()
    )
    roles = [[message.role for message in part.messages] for part in parts]
    assert roles == [["ann", "bob", "ann"], ["cy", "ann", "cy"], ["dee", "bob"]]


def test_reconstructs_large_random_reply_tree(spark, spread_out):
    rng, size = random.Random(7), 300
    bodies = [f"{generate_text(turn, 25)}. Thanks." for turn in range(size)]
    parents = [None] + [
        rng.choice([0, n - 1, n - 1, rng.randrange(n)]) for n in range(1, size)
    ]
    replies, rows = defaultdict(list), []
    for turn, parent in enumerate(parents):
        replies[parent].append(turn)
        quote = (
            ""
            if parent is None
            else textwrap.indent(textwrap.fill(bodies[parent], 30), "> ")
        )
        rows.append((1, turn, "user", f"{quote}\n{bodies[turn]}"))

    def walk_preorder(turn: int, depth: int):
        yield turn, bodies[turn], parents[turn], depth
        for reply in replies[turn]:
            yield from walk_preorder(reply, depth + 1)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        threaded_df = thread_messages(messages(spark, rows)).orderBy("position")
    assert to_tuples(
        threaded_df.select("turn", "text", "parent_turn", "depth")
    ) == list(walk_preorder(0, 0))


def test_links_top_posted_reply_to_original_message(spark):
    texts = [
        "Shall we walk?",
        "Who has the key?",
        f"Gladly.\n{QUOTED_MESSAGE_HEADER}\n\nShall we walk?",
    ]
    threaded_df = thread_messages(
        messages(spark, [(1, n, "user", t) for n, t in enumerate(texts)])
    )
    assert to_tuples(
        threaded_df.orderBy("position").select("text", "parent_turn", "quote_level")
    ) == [
        ("Shall we walk?", None, None),
        ("Who has the key?", 0, None),
        ("Gladly.", 0, 1),
    ]


def test_handles_empty_input(spark):
    assert thread_messages(messages(spark, [])).isEmpty()


def test_preserves_order_of_conversations_without_quotes(spark, sample_dir):
    expected = read_table_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    threaded_df = threaded_conversations(spark, sample_dir)
    assert to_multiset(
        threaded_df.select("conv_id", "position", "role", "text")
    ) == to_multiset(expected)
