from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from platbook.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_no_python_udfs,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def numbered(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "id as doc_id", "repeat('x', int(id % 50)) as text"
    )


def assert_balanced_contiguous_shards(rows, num_shards: int) -> None:
    sizes = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.mark.parametrize(("rows", "shards"), [(0, 8), (3, 8), (1001, 8), (500, 1)])
def test_assigns_each_row_a_unique_shard_slot(spark, rows, shards):
    result = shuffle_into_shards(
        numbered(spark, rows), shards=shards, bucket_bytes=4000
    ).collect()
    assert sorted(row.doc_id for row in result) == list(range(rows))
    assert_balanced_contiguous_shards(result, shards)


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = numbered(spark, 500)
    shuffled = shuffle_into_shards(docs)
    assert collect_sorted_tuples(shuffled) == collect_sorted_tuples(
        shuffle_into_shards(docs.repartition(13, "text"))
    )
    assert (
        len(
            set(collect_sorted_tuples(shuffled))
            & set(collect_sorted_tuples(shuffle_into_shards(docs, seed=1)))
        )
        < 10
    )
    assert_no_python_udfs(shuffled)


def test_output_position_is_independent_of_input_position(spark):
    result = shuffle_into_shards(
        numbered(spark, 20_000), shards=1, bucket_bytes=300_000
    ).toArrow()
    counts, _, _ = np.histogram2d(
        result["doc_id"].to_numpy(), result["slot"].to_numpy(), bins=20
    )
    chi_square = ((counts - 50) ** 2 / 50).sum()
    assert 270 < chi_square < 460


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    docs = numbered(spark, 5000).union(spark.range(2500).selectExpr("7L", "'copy'"))
    result = shuffle_into_shards(docs, bucket_bytes=40_000).collect()
    assert_balanced_contiguous_shards(result, 8)
    duplicate_counts = Counter(row.shard for row in result if row.text == "copy")
    assert duplicate_counts.total() == 2500 and all(
        240 < duplicate_counts[shard] < 390 for shard in range(8)
    )


def test_preserves_edge_case_rows_and_columns(spark):
    rows = [
        (1, None),
        (1, None),
        (1, "other"),
        (None, ""),
        (None, None),
        (2, "long " * 400_000),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)).selectExpr(
        "*", "map('k', doc_id) as extra"
    )
    result = shuffle_into_shards(
        docs.selectExpr("*", "'old' as Shard"), shards=4, bucket_bytes=100_000
    )
    assert_balanced_contiguous_shards(result.collect(), 4)
    assert collect_sorted_tuples(result.drop("shard", "slot")) == collect_sorted_tuples(
        docs
    )


@pytest.mark.parametrize("rows", [0, 900])
def test_shard_files_are_written_in_slot_order(spark, tmp_path, rows):
    sharded = shuffle_into_shards(numbered(spark, rows), shards=3, bucket_bytes=5000)
    assert collect_sorted_tuples(
        write_shards(sharded, str(tmp_path / "shards")).select(sharded.columns)
    ) == collect_sorted_tuples(sharded)
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(rows // 3))
