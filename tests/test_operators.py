"""Test the generic operators against brute-force results on skewed data, using both small- and large-input plans."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from platbook.operators import (
    components,
    ordering,
    quantiles,
    sampling,
    similarity,
    sizing,
)
from platbook.session import default_settings
from platbook.sources.workspace import MAX_SIZE_ESTIMATE, checkpoint
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_jobs import group_rows

# A third of the rows share the hot key 0, a third have a unique key, and a third have a null key.
SKEWED_KEY = "case when id % 3 = 0 then 0 when id % 3 = 1 then id end as key"


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def many_tasks(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 32)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def max_partition_fraction(df) -> float:
    sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), *df.columns).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_plan, how):
    df = spark.range(300).selectExpr("id", SKEWED_KEY)
    lookup_df = spark.range(0, 300, 2).selectExpr("id as key", "id * 10 as value")
    assert_same_rows(
        sizing.lookup_join(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_large_lookup_join_avoids_skew_from_hot_and_null_keys(
    spark, as_if_large, many_tasks
):
    df = spark.range(3000, numPartitions=64).selectExpr(SKEWED_KEY)
    lookup_df = spark.range(3000).selectExpr("id as key", "id as value")
    assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(sizing.lookup_join(df, lookup_df, ["key"])) < 1 / 8


def test_measured_size_includes_long_and_nested_values(spark):
    df = spark.range(10).selectExpr(
        "repeat('x', 1000) as text", "array(repeat('y', 1000)) as nested"
    )
    measured = sizing.checkpoint_and_measure(df)
    assert measured.rows == measured.frame.count() == 10
    assert 20_000 < measured.bytes < 22_000


def test_positions_have_no_gaps(spark, either_plan):
    keys = random.Random(1).sample(range(-(10**12), 10**12), 1000)
    numbered_df, count = ordering.with_position(
        spark.createDataFrame([(key,) for key in keys], "key long"), ["key"], "at"
    )
    assert (count, dict(numbered_df.collect())) == (
        1000,
        {key: i for i, key in enumerate(sorted(keys))},
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [(13, [1, 2, 3, 4, 4, 5, 6, 7, 7, 8, 9, 10, 10]), (3, [4, 7, 10])],
)
def test_batches_end_at_decile_boundaries(spark, rows, expected):
    batched_df = ordering.assign_batches(spark.range(rows), ["id"], 10)
    assert [row.batch_no for row in batched_df.sort("id").collect()] == expected


def test_with_previous_crosses_range_boundaries_within_hot_key(spark, as_if_large):
    df = spark.range(2000).selectExpr("if(id % 2 = 0, 50, id % 101) as key", "id")
    result = ordering.with_previous(df, ["key"], ["id"], "previous")
    groups = group_rows(sorted(df.collect()), lambda row: row.key).values()
    assert {row.id: row.previous for row in result.collect()} == {
        row.id: previous for rows in groups for previous, row in pairwise([None, *rows])
    }
    range_sizes = Counter(
        row[ordering.RANGE_COLUMN]
        for row in ordering.with_range_id(df, ["key", "id"]).collect()
    )
    assert max(range_sizes.values()) < 500


def test_sampling_is_independent_of_partitioning(spark):
    dfs = [spark.range(2001).repartition(num_partitions) for num_partitions in (1, 5)]
    samples = [
        set(sampling.random_sample(df, ["id"], 7, seed).collect())
        for seed in (1, 2)
        for df in dfs
    ]
    assert samples[0] == samples[1] != samples[2] == samples[3] and len(samples[0]) == 7
    stride_df = sampling.stride_sample(dfs[1], ["id"], 1000, "at")
    assert sorted(stride_df.collect()) == [(0, 0), (1000, 1000), (2000, 2000)]


def test_numeric_summary_matches_numpy(spark, either_plan):
    rng = random.Random(2)
    groups = {
        f"size {size}": [float(rng.randrange(6)) for _ in range(size)]
        for size in range(2, 12)
    }
    groups[None] = [0.0] * 900 + [rng.lognormvariate(0, 3) for _ in range(1100)]
    groups["far from zero"] = [1e12 + rng.randrange(100) for _ in range(300)]
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    counts_df = quantiles.count_values(
        spark.createDataFrame(rows, "name string, value double"), ["name"]
    )
    summaries = quantiles.numeric_summary(counts_df, ["name"]).collect()
    assert len(summaries) == len(groups)
    for name, *statistics in summaries:
        values = groups[name]
        expected = [
            len(values),
            np.mean(values),
            np.std(values, ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        ]
        assert statistics == pytest.approx(expected, rel=1e-9)


def test_quartiles_of_decimals_are_exact(spark):
    values = [(1, Decimal("9999999999999999.98")), (1, Decimal("9999999999999999.99"))]
    counts_df = quantiles.count_values(
        spark.createDataFrame(values, "key int, value decimal(18,2)"), ["key"]
    )
    assert quantiles.numeric_summary(counts_df, ["key"]).first().p25 == Decimal(
        "9999999999999999.9825"
    )


def test_connected_components_on_chain_star_and_pair_graphs(spark, monkeypatch):
    chain = random.Random(3).sample(range(600), 600)
    edges = [*pairwise(chain), *((leaf, 1500) for leaf in range(1000, 2000))]
    edges += [(5001, 5000), (5000, 5001), (7000, 7000)]
    # Limit each task to a few edges at a time to force many iterations.
    monkeypatch.setattr(components, "BATCHES_AT_A_TIME", 2)
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        actual = dict(
            components.connected_components(
                spark.createDataFrame(edges, "a int, b int")
            ).collect()
        )
    assert actual == {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys(range(1000, 2000), 1000),
        5000: 5000,
        5001: 5000,
    }


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
@pytest.mark.parametrize("crowd", [1, 8, 10_000])
def test_similar_pairs_match_brute_force(spark, monkeypatch, crowd, max_distance):
    monkeypatch.setattr(similarity, "CROWDED_SEGMENT", crowd)
    rng = random.Random(4)
    rows = sorted(
        {
            (rng.randrange(2), "".join(rng.choices("AB𝒵", k=rng.randrange(11))))
            for _ in range(300)
        }
    )
    names_df = spark.createDataFrame(rows, "place int, name string")
    actual = similarity.find_similar_pairs(names_df, "place", "name", max_distance)
    pairs = [
        (place_a, a, b, edit_distance(a, b))
        for (place_a, a), (place_b, b) in combinations(rows, 2)
        if place_a == place_b
    ]
    assert sorted(actual.collect()) == [
        pair for pair in pairs if pair[3] <= max_distance
    ]


def test_similar_pairs_in_large_group_with_common_suffix_and_long_names(spark):
    common_suffix_df = spark.range(5000).selectExpr(
        "concat(upper(left(md5(string(id)), 12)), ' HOLDINGS LLC') as name"
    )
    long_name = "".join(random.Random(5).choices("ABCDEFGH ", k=900))
    near_duplicates = [
        "ZEBRA MEADOW HOLDINGS LLC",
        "ZEBAR MEADOW HOLDINGS LLC",
        long_name,
        f"Z{long_name[:-1]}",
    ]
    names_df = common_suffix_df.union(
        spark.createDataFrame([(name,) for name in near_duplicates])
    ).withColumn("place", F.lit("PO BOX 1"))
    actual = {
        (row["a"], row["b"])
        for row in collect_rows(
            similarity.find_similar_pairs(names_df, "place", "name", 2)
        )
    }
    assert actual == {
        tuple(sorted(near_duplicates[:2])),
        tuple(sorted(near_duplicates[2:])),
    }


def test_similar_pairs_in_large_group_of_long_names_with_common_prefix_and_suffix(
    spark,
):
    prefix, suffix = (
        "".join(random.Random(seed).choices("ABCDEFGH ", k=450)) for seed in (1, 2)
    )
    numbers = sorted(str(number) for number in range(0, 3000, 17))
    names_df = spark.createDataFrame(
        [(1, prefix + number + suffix) for number in numbers], "place int, name string"
    )
    actual = similarity.find_similar_pairs(names_df, "place", "name", 2).collect()
    expected = {
        frozenset(pair): edit_distance(*pair)
        for pair in combinations(numbers, 2)
        if edit_distance(*pair) <= 2
    }
    assert {
        frozenset((a[450:-450], b[450:-450])): distance for _, a, b, distance in actual
    } == expected


@pytest.mark.parametrize(
    "shared", [slice(0, 300), slice(300, 600), slice(0, 600), slice(5, 895)]
)
def test_blocking_key_count_is_bounded_for_long_names_with_common_substring(
    spark, shared
):
    rng = random.Random(7)
    common_chars = rng.choices("ABCDEFGH", k=900)
    names = set()
    while len(names) < 200:
        name = rng.choices("ABCDEFGH", k=900)
        name[shared] = common_chars[shared]
        for _ in range(rng.choice([1, 1, 1, 4])):
            names.add("".join(name))
            position = rng.randrange(900)
            name[position : position + rng.randrange(2)] = rng.choices(
                "XYZ", k=rng.randrange(2)
            )
    texts_df = spark.createDataFrame(
        enumerate(sorted(names)), "id long, text string"
    ).withColumn("group", F.lit(1))

    all_pairs_df = texts_df.selectExpr("group", "text as a").join(
        texts_df.selectExpr("group", "text as b"), "group"
    )
    expected = (
        all_pairs_df.filter("a < b")
        .withColumn("distance", F.levenshtein("a", "b", 2))
        .filter("distance > 0")
    )
    assert sorted(
        similarity.find_similar_pairs(texts_df, "group", "text", 2).collect()
    ) == sorted(expected.collect())
    assert (
        similarity.build_blocking_keys(texts_df, 2).count()
        < len(names) * similarity.SHORT_TEXT_LENGTH**2
    )


def test_offsets_are_running_totals_within_groups_of_any_size(spark, as_if_large):
    df = spark.range(500).selectExpr(
        "id", "if(id % 3 = 0, nullif(id % 7, 0), 9) as group", "id % 5 as amount"
    )
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumn(
        "offset", F.zeroifnull(F.sum("amount").over(preceding_window))
    )
    actual = ordering.with_offset(df, ["group"], ["id"], "amount", "offset")
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(10)
    for _ in range(14):
        df = checkpoint(df.join(df, "id"))
    assert (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < MAX_SIZE_ESTIMATE
        and df.count() == 10
    )
