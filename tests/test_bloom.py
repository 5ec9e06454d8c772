import re

import pytest

from platbook.operators import bloom, sizing
from platbook.operators.bloom import build_bloom_filter, bloom_lookup_join
from tests.support.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize(("room", "passing"), [(1 << 20, 1 / 300), (32 << 10, 1 / 6)])
def test_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, room, passing
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", room)
    present_df = spark.range(60_000)
    absent_df = spark.range(60_000, 160_000)
    bloom_filter = build_bloom_filter(present_df, ["id"], 60_000)
    assert bloom_filter.size * bloom.BITMAP_BITS <= 8 * room
    assert bloom_filter.ruled_out(present_df).count() == 0
    assert bloom_filter.possible(absent_df).count() < passing * 100_000


def test_build_returns_none_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 32 << 10)
    assert build_bloom_filter(spark.range(70_000), ["id"], 70_000) is None


def test_empty_filter_excludes_all_rows_and_rejects_mismatched_key_types(spark):
    bloom_filter = build_bloom_filter(spark.range(0), ["id"], 0)
    assert bloom_filter.ruled_out(spark.range(5)).count() == 5
    with pytest.raises(TypeError):
        bloom_filter.possible(spark.range(5).selectExpr("int(id) as id"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join_despite_false_positives(
    spark, monkeypatch, how
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", bloom.BITMAP_BITS // 8)
    key_exprs = "nullif(id % 12000, 7) as a", "nullif(string(id % 3), '2') as b"
    df = spark.range(15_000).selectExpr(
        "id", *key_exprs, "'mine' as _number", "'mine' as _bitmap"
    )
    lookup_df = spark.range(8000).selectExpr(*key_exprs, "-id as found")
    assert_same_rows(
        bloom_lookup_join(df, lookup_df, ["a", "b"], how),
        collect_rows(df.join(lookup_df, ["a", "b"], how)),
    )


def test_only_candidate_rows_are_shuffled(spark, capsys, as_if_midsized):
    df = spark.range(1000).selectExpr("id", "repeat(string(id), 100) as text")
    bloom_lookup_join(df, spark.range(10), ["id"], "left_anti").explain()
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"- Exchange .*\n.*?- (\w+)", plan)
    assert shuffle_inputs[0] == "BroadcastHashJoin" and len(shuffle_inputs) == 2
    assert re.search(r"BroadcastHashJoin .* LeftAnti", plan)
