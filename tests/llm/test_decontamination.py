import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platbook.llm.decontamination import drop_leaks, find_leaks, find_nearest_passage
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    random_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = "Which river flows through both Vienna and Budapest on its way to the sea?"


def reference_nearest_match(pattern, text) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_word != word),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(max_examples=500, deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_nearest_passage(pattern, text) == reference_nearest_match(pattern, text)


@pytest.mark.parametrize(
    ("error_rate", "block_bytes"), [(0.2, 1 << 20), (0.35, 400), (0, 1 << 20)]
)
def test_leaks_match_brute_force(spark, error_rate, block_bytes):
    rng = random.Random(4)
    items = [rng.choices("abcdef", k=rng.choice([5, 6, 11, 30, 70])) for _ in range(12)]
    texts = []
    for _ in range(80):
        passage = list(rng.choice(items))
        for _ in range(rng.randrange(len(passage) // 3 + 1)):
            pos = rng.randrange(len(passage))
            passage[pos : pos + rng.randrange(2)] = rng.choices(
                "abcdefg", k=rng.randrange(2)
            )
        prefix, suffix = (
            rng.choices("abcdefg", k=rng.choice([0, 15])) for _ in range(2)
        )
        texts.append([*prefix, *passage, *suffix])
    pairs = (
        (doc_id, item_id, len(words), *reference_nearest_match(words, text))
        for doc_id, text in enumerate(texts)
        for item_id, words in enumerate(items)
    )
    expected = [pair for pair in pairs if pair[3] <= round(error_rate * pair[2], 6)]

    docs = table(spark, DOCUMENT_SCHEMA, enumerate(map(" ".join, texts)))
    benchmark = table(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    assert (
        sorted(
            find_leaks(
                docs, benchmark, error_rate=error_rate, block_bytes=block_bytes
            ).collect()
        )
        == expected
    )
    clean_rows = drop_leaks(
        docs, benchmark, error_rate=error_rate, block_bytes=block_bytes
    ).collect()
    assert {row.doc_id for row in clean_rows} == set(range(80)) - {
        doc_id for doc_id, *_ in expected
    } and len(expected) > 15


def test_handles_edge_case_documents_and_benchmark_items(spark):
    reworded = (
        "WHICH river runs through both\nVienna, and Budapest (on its way to the sea)"
    )
    rows = [
        (1, reworded),
        (1, reworded),
        (1, "clean"),
        (2, f"{random_text(300_000, 1)} {QUESTION}"),
        (None, QUESTION),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, "I said yes, sir, to that"),
        (6, "Yes sir!"),
        (7, QUESTION[:40]),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    items = table(
        spark,
        BENCHMARK_SCHEMA,
        [(1, QUESTION), (1, QUESTION), (None, "Yes, sir."), (3, None), (4, "?!")],
    )

    leaks = collect_sorted_tuples(
        find_leaks(docs, with_conflicting_columns(items)).select(
            "doc_id", "item_id", "distance", "end_word"
        )
    )
    assert leaks == [
        (1, 1, 1, 14),
        (1, 1, 1, 14),
        (2, 1, 0, 300_014),
        (6, None, 0, 2),
        (None, 1, 0, 14),
    ]
    assert collect_sorted_tuples(drop_leaks(docs, items)) == collect_sorted_tuples(
        docs.filter("doc_id in (3, 4, 5, 7) or text = 'clean'")
    )


def test_empty_tables(spark):
    docs = table(spark, DOCUMENT_SCHEMA, [(1, QUESTION)])
    items = table(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
    assert find_leaks(docs.limit(0), items).count() == 0
    assert drop_leaks(docs, items.limit(0)).count() == 1
