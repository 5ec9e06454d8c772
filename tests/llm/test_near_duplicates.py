import random
from itertools import combinations

import numpy as np
import pytest

from platbook.llm import hyperminhash, near_duplicates
from platbook.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    random_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
    random_words,
)


def reference_groups(rows, threshold_percent: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and 100 * overlap
            >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
            and components[a] != components[b]
        ):
            root_id, merged_id = sorted([components[a], components[b]])
            components = {
                doc_id: root_id if component_id == merged_id else component_id
                for doc_id, component_id in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in components.items()
    )


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"new{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build clusters of varying similarity, a long chain, a large near-duplicate cluster and pairs sharing boilerplate."""
    rng, texts = random.Random(5), []
    for cluster_id in range(40):
        text = random_words(rng.choice([12, 60, 250]), cluster_id)
        texts += [apply_random_edits(text, rng.randrange(5), rng) for _ in range(3)] + [
            text,
            text[1:],
        ]
    chain = random_words(700, 100)
    large_cluster_base = random_words(120, 101)
    boilerplate = random_words(150, 102)
    texts += [chain[start : start + 200] for start in range(0, 500, 12)]
    texts += [
        apply_random_edits(large_cluster_base, rng.randrange(4), rng)
        for _ in range(150)
    ]
    texts += [
        boilerplate + random_words(30, 200 + i // 2) + [str(i)] for i in range(60)
    ]
    rng.shuffle(texts)
    return [(3 * i, " ".join(text)) for i, text in enumerate(texts)]


def random_overlapping_sets(
    num_shared: int, num_unique: int, seed: int
) -> list[np.ndarray]:
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, num_shared + 2 * num_unique, dtype=np.uint64
    )
    return [hashes[: num_shared + num_unique], hashes[num_unique:]]


@pytest.mark.parametrize(
    ("shared", "own"), [(8, 1), (170, 15), (3000, 3000), (0, 4000)]
)
def test_corrected_jaccard_estimate_is_unbiased(shared, own):
    sketches = [
        hyperminhash.build_sketches(random_overlapping_sets(shared, own, seed))
        for seed in range(2000)
    ]
    size = np.array([shared + own])
    estimates = [
        hyperminhash.estimate(pair[0], size[0], pair[1:], size)[0][0]
        for pair in sketches
    ]
    assert np.mean(estimates) == pytest.approx(
        shared / (shared + 2 * own), abs=0.003 if shared else 0.00007
    )


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (80, 10), (8000, 1000)])
def test_sets_at_threshold_share_lsh_band_regardless_of_size(shared, own):
    sets = [
        hashes
        for seed in range(300)
        for hashes in random_overlapping_sets(shared, own, seed)
    ]
    registers = hyperminhash.densify(hyperminhash.build_sketches(sets))
    width = hyperminhash.band_width(0.8)
    band_matches = (
        (registers[::2] == registers[1::2])[:, : 256 // width * width]
        .reshape(300, -1, width)
        .all(axis=2)
    )
    assert band_matches.any(axis=1).all() and band_matches.mean() == pytest.approx(
        0.8**width, abs=0.03
    )


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force(spark, corpus, percent):
    groups = find_near_duplicate_groups(
        table(spark, DOCUMENT_SCHEMA, corpus), threshold=percent / 100
    )
    assert sorted(groups.collect()) == reference_groups(corpus, percent)


def test_splitting_cells_into_blocks_preserves_groups(
    spark, corpus, monkeypatch, as_if_large
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 12)
    groups = find_near_duplicate_groups(
        table(spark, DOCUMENT_SCHEMA, corpus), threshold=0.85
    )
    assert sorted(groups.collect()) == reference_groups(corpus, 85)


def test_deduplication_with_bloom_filters_matches_reference(
    spark, corpus, as_if_midsized
):
    deduplicated = drop_near_duplicates(
        table(spark, DOCUMENT_SCHEMA, [*corpus, *corpus[:9]])
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        row[0] for row in reference_groups(corpus, 80) if row[3]
    ]


def test_threshold_is_exact_and_full_texts_are_compared(spark):
    words = random_words(104, 1)
    prefix = random_text(60_000, 2)
    texts = [
        " ".join(words),
        " ".join(words[:89]),
        " ".join(words[16:]),
        f"{prefix} {random_text(20_000, 3)}",
    ]
    texts += [
        f"{prefix} {random_text(20_000, 4)}",
        f"{texts[3]} more",
        None,
        "",
        " \n",
        "One  TWO",
        "one\ttwo",
        "É",
        "é",
    ]
    groups = sorted(
        find_near_duplicate_groups(
            table(spark, DOCUMENT_SCHEMA, enumerate(texts)), threshold=0.85
        ).collect()
    )
    assert [row.component_id for row in groups] == [
        0,
        0,
        2,
        3,
        4,
        3,
        6,
        7,
        8,
        9,
        9,
        11,
        12,
    ]
    assert groups == reference_groups(enumerate(texts), 85)


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(100, 1)
    rows = [
        (4, text),
        (2, f"{text} end"),
        (2, f"{text} end"),
        (4, "other"),
        (None, text),
        (5, None),
        (6, None),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    expected = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows[2:]))
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == collect_sorted_tuples(
        expected
    )
    assert drop_near_duplicates(docs.limit(0)).count() == 0
