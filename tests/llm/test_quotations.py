"""Tests for quotation-based message threading. All messages are synthetic."""

import random
import textwrap

from platbook.llm.quotations import to_chats, thread_messages
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_no_python_udfs,
    random_text,
    table,
    with_conflicting_columns,
)

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
EMAILS = [
    "Shall we meet on Friday? The hall is free.",
    "On Monday, Ash wrote:\r\n> Shall we meet\r\n> on Friday?\r\n\r\nFriday suits me.",
    "> THE HALL IS FREE\nIt is being painted.",
    " > Ash wrote:\n > > Shall we meet on Friday?\n > Friday suits me.\nMe too.\n> Nobody wrote this.\nUntil then!",
    "Good.",
]


def run_message_threading(spark, rows) -> list:
    result = thread_messages(
        with_conflicting_columns(table(spark, MESSAGE_SCHEMA, rows))
    ).collect()
    return sorted(result, key=lambda row: (row.conv_id or 0, row.message_no))


def test_converts_email_thread_to_chat(spark):
    result = thread_messages(
        table(
            spark,
            MESSAGE_SCHEMA,
            [(7, turn, "user", text) for turn, text in enumerate(EMAILS)],
        )
    )
    columns = [
        "turn",
        "reply_to",
        "depth",
        "quote_levels",
        "quoted_passages",
        "linked_passages",
    ]
    assert result.orderBy("position").select(columns).collect() == [
        (0, None, 0, 0, 0, 0),
        (1, 0, 1, 1, 1, 1),
        (3, 1, 2, 2, 3, 2),
        (4, 3, 3, 0, 0, 0),
        (2, 0, 1, 1, 1, 1),
    ]
    parts = to_chats(result, messages_per_part=3).orderBy("part").collect()
    assert [[message.content for message in part.messages] for part in parts] == [
        [EMAILS[0], "Friday suits me.", "Me too.\nUntil then!"],
        ["Good.", "It is being painted."],
    ]
    assert_no_python_udfs(result)


def test_reconstructs_random_threads_from_quotations(spark, as_if_large):
    rng, rows, expected = random.Random(3), [], []
    for conv_id, length in enumerate([1, 2, 5, 9, 120]):
        bodies = [
            f"{random_text(20, 1000 * conv_id + turn)}." for turn in range(length)
        ]
        parents = [
            None,
            *(
                rng.choice([0, turn - 1, rng.randrange(turn)])
                for turn in range(1, length)
            ),
        ]
        paths = []
        for turn, parent in enumerate(parents):
            paths.append([turn] if parent is None else [*paths[parent], turn])
            ancestors = list(enumerate(paths[turn][-2:-5:-1], 1))[::-1]
            quoted = [
                "> " * level + line
                for level, ancestor in ancestors
                for line in textwrap.wrap(bodies[ancestor], 30 + level)
            ]
            rows.append(
                (conv_id, 10 * turn, "user", "\n".join([*quoted, bodies[turn]]))
            )
        expected += [
            (bodies[i], parents[i], sorted(paths).index(path), len(path) - 1)
            for i, path in enumerate(paths)
        ]
    rng.shuffle(rows)
    assert [
        (row.text, row.reply_to, row.position, row.depth)
        for row in run_message_threading(spark, rows)
    ] == expected


def test_quotations_link_only_to_earlier_messages_in_same_conversation(spark):
    texts = [
        (1, "Elsewhere."),
        (2, "Hello."),
        (2, "> Later.\n> Elsewhere.\nEarly."),
        (2, "Later."),
    ]
    result = run_message_threading(
        spark,
        [(conv_id, turn, "user", text) for turn, (conv_id, text) in enumerate(texts)],
    )
    assert [(row.reply_to, row.linked_passages) for row in result] == [
        (None, 0),
        (None, 0),
        (0, 0),
        (1, 0),
    ]


def test_handles_nulls_ties_duplicates_and_very_long_texts(spark):
    long_quotation = "> > again and again\n" * 50_000 + "Enough."
    rows = [
        (1, None, None, "Last."),
        (1, 0, "user", "Twice."),
        (1, 0, "user", "Twice."),
        (1, 1, "user", None),
    ]
    result = run_message_threading(
        spark, [*rows, (1, 2, "user", "> Twice."), (None, 0, "user", long_quotation)]
    )
    assert [(row.conv_id, row.text, row.reply_to) for row in result] == [
        (None, "Enough.", None),
        (1, "Twice.", None),
        (1, "Twice.", 0),
        (1, None, 1),
        (1, "", 0),
        (1, "Last.", 3),
    ]
    assert all(row[name] == "mine" for row in result for name in CONFLICTING_COLUMNS)


def test_empty_table_returns_no_rows(spark):
    assert run_message_threading(spark, []) == []
