import random
from collections import Counter
from fractions import Fraction

import pytest

from platbook.llm.mixing import (
    assign_cyclic_weights,
    apply_mix,
    plan_mix,
    allocate_sainte_lague,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    random_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def reference_apportionment(parties: list[tuple], seats: int) -> list[int]:
    allocated = [0] * len(parties)
    for _ in range(seats):
        quotients = [
            (-Fraction(votes, 2 * allocated[key] + 1), key)
            for key, votes, limit in parties
            if votes and allocated[key] < limit
        ]
        if quotients:
            allocated[min(quotients)[1]] += 1
    return allocated


def reference_targets(sizes: dict, weights: dict) -> dict:
    targets, remaining = {}, Fraction(3, 2) * sum(sizes.values())
    while pending_sources := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, pending_sources))
            for source in pending_sources
        }
        capped = {
            source: 2 * sizes[source]
            for source in pending_sources
            if shares[source] > 2 * sizes[source]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


@pytest.mark.parametrize("seats", [0, 7, 500, 100_000])
def test_sainte_lague_matches_sequential_allocation(spark, seats):
    rng = random.Random(seats)
    parties = [
        (key, rng.choice([0, 1, 3, 3, 15, 900]), rng.choice([0, 2, 40, 400]))
        for key in range(30)
    ]
    allocation = allocate_sainte_lague(
        table(spark, "key long, votes double, limit long", parties), seats
    )
    assert [
        row.seats for row in sorted(allocation.collect())
    ] == reference_apportionment(parties, min(seats, 12_000))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    sources = rng.choices(
        ["hot", "B", "a", "é", None, "small"], [40, 20, 10, 10, 15, 1], k=600
    )
    rows = [
        (doc_id, source, random_text(rng.randrange(200), doc_id))
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (600, "a", None),
        (601, "mute", " \t"),
        (None, "B", "one\xa0word"),
        (602, "hot", random_text(30_000, 1)),
    ]
    return with_conflicting_columns(table(spark, SOURCE_DOCUMENT_SCHEMA, rows))


def build_mix_plan(docs, **options):
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, (3, 1, 2)),
        volume=1.5,
        max_epochs=2,
        shards=5,
        **options,
    )


@pytest.fixture(scope="module")
def mix(docs):
    return build_mix_plan(docs)


def test_every_source_is_within_one_block_of_its_target(docs, mix):
    sizes, sampled_words = Counter(), Counter()
    for row in docs.collect():
        sizes[row.source] += len((row.text or "").encode().split())
    targets = reference_targets(
        sizes, dict(zip(["B", "a", "hot", "mute", "small", "é", None], [3, 1, 2] * 3))
    )
    for row in mix.documents.collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert 0 <= row.taken <= 2 * row["size"]
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= mix.block_words
        for source, target in targets.items()
    )
    assert mix.documents.count() == docs.count()


def test_blocks_are_equal_sized_and_fill_shard_quotas(mix):
    blocks = (
        mix.documents.selectExpr("source", "inline(pieces)")
        .groupBy("source", "shard", "block")
        .sum("words")
    )
    blocks = blocks.collect()
    partial_blocks = Counter(
        source for source, *_, words in blocks if words != mix.block_words
    )
    assert max(partial_blocks.values(), default=0) <= 1
    quotas = Counter(
        {(row.source, row.shard): row.blocks for row in mix.quotas.collect()}
    )
    assert Counter((row.source, row.shard) for row in blocks) == quotas
    shard_totals = Counter(row.shard for row in blocks).values()
    assert len(shard_totals) == 5 and max(shard_totals) - min(shard_totals) <= 1


def test_mixed_texts_match_planned_word_counts(docs, mix):
    texts = {row.doc_id: row.text for row in docs.collect()}
    sampled_words = Counter()
    for row in apply_mix(docs, mix).collect():
        assert texts[row.doc_id].startswith(row.text) and all(
            row[name] == "mine" for name in CONFLICTING_COLUMNS
        )
        sampled_words[row.doc_id] += len(row.text.encode().split())
    assert sampled_words == Counter(
        dict(mix.documents.select("doc_id", "taken").collect())
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs, mix):
    assert collect_sorted_tuples(
        build_mix_plan(docs.repartition(11)).documents
    ) == collect_sorted_tuples(mix.documents)
    samples = [
        collect_sorted_tuples(plan.documents.select("doc_id", "taken"))
        for plan in (mix, build_mix_plan(docs, seed=1))
    ]
    assert samples[0] != samples[1]


def test_counts_duplicate_rows_and_excludes_unweighted_sources(spark, as_if_large):
    docs = table(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(1, "a", "one two three four")] * 50 + [(2, "b", random_text(200, 1))],
    )
    mix = plan_mix(
        docs,
        table(spark, "source string, weight double", [("a", 1), ("absent", 5)]),
        volume=0.25,
    )
    assert collect_sorted_tuples(mix.documents.groupBy("source").sum("taken")) == [
        ("a", 100),
        ("b", 0),
    ]
    assert [row.text for row in apply_mix(docs, mix).collect()] == ["one two"] * 50


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_produces_empty_mix(spark, rows):
    docs = table(spark, SOURCE_DOCUMENT_SCHEMA, rows)
    mix = build_mix_plan(docs)
    assert collect_sorted_tuples(mix.documents.select("target", "taken")) == [
        (0.0, 0)
    ] * len(rows)
    assert apply_mix(docs, mix).count() == 0
