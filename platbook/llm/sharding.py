"""Randomly shuffle a table into shards with a two-pass external shuffle, in pure Spark SQL.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. The concatenated buckets form a uniform permutation (Sanders, "Random permutations on
distributed, external and hierarchical memory", 1998), which is split into shards. Rows cross the network once.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.llm.corpus import pack_columns, unpack_columns
from platbook.sources.files import literally

# Per-row overhead in a bucket, in bytes, on top of the row's values.
ROW_OVERHEAD = 64
# Maximum number of duplicates of one row that a single task enumerates.
COPIES_PER_TASK = 1000

# Rows arrive in a bucket in nondeterministic order, so sort them first to make the shuffle reproducible.
_DETERMINISTIC_SORT_SQL = """
    array_sort(rows, (a, b) -> case
        when a.draw != b.draw then if(a.draw < b.draw, -1, 1)
        when to_json(a.row) != to_json(b.row) then if(to_json(a.row) < to_json(b.row), -1, 1)
        else 0 end)
"""


def shuffle_into_shards(
    df: DataFrame,
    *,
    shards: int = 8,
    key: str = "doc_id",
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and ``slot`` within it. Shard sizes differ by at most one row.

    The result is determined by the rows and parameters, regardless of input layout or task retries.
    Each task needs about ten times ``bucket_bytes`` of memory; increase it for a large corpus to reduce the task count.

    If ``key`` is unique, rows are bucketed by its hash. Otherwise they are hashed by content and duplicate index,
    which costs one extra shuffle but places even exact duplicates independently. Nulls are treated as ordinary
    values, and a text larger than a bucket only enlarges that bucket. Input columns named ``shard`` or ``slot`` are
    replaced and all others are preserved. With fewer rows than shards, or empty input, some shards stay empty.
    """
    packed = pack_columns(df, draw=F.xxhash64(F.lit(seed), df[key]))
    row_bytes = F.octet_length(F.col("row").cast("string")) + ROW_OVERHEAD
    key_stats = packed.groupBy(F.col("row")[key]).agg(
        F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    )
    total_rows, total_bytes, max_per_key = (
        n or 0
        for n in key_stats.agg(F.sum("rows"), F.sum("bytes"), F.max("rows")).first()
    )
    if max_per_key > 1:
        packed = _with_content_hash(packed, seed)

    num_buckets = max(shards, math.ceil(total_bytes / bucket_bytes))
    bucketed = packed.select(
        F.pmod("draw", F.lit(num_buckets)).cast("int").alias("bucket"),
        F.struct("*").alias("entry"),
    )
    # Send each bucket its global row offset as one extra row in the same shuffle. The unpartitioned window covers
    # only these rows: one per second-pass task.
    counts = bucketed.groupBy("bucket").count()
    offset = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    with_offsets = bucketed.unionByName(
        counts.select("bucket", offset.alias("before")), allowMissingColumns=True
    )

    # Spark's `shuffle` is Fisher-Yates, reseeded per partition, so use the bucket number as the partition id.
    buckets = with_offsets.repartitionById(num_buckets, "bucket").groupBy("bucket")
    buckets = buckets.agg(
        F.collect_list("entry").alias("rows"), F.max("before").alias("before")
    )
    shuffled = F.shuffle(F.expr(_DETERMINISTIC_SORT_SQL)["row"], seed)
    positioned = buckets.select("before", F.posexplode(shuffled).alias("place", "row"))

    shard = F.expr(f"(before + place) * {shards} div {max(total_rows, 1)}")
    shard_start = F.expr(f"(shard * {total_rows} + {shards - 1}) div {shards}")
    output_cols = {
        "shard": F.col("shard").cast("int"),
        "slot": F.expr("before + place") - shard_start,
    }
    return unpack_columns(positioned.withColumn("shard", shard), output_cols)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new directory, and return the written data.

    Reading a shard's files in filename order yields its rows in ``slot`` order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(literally(path))


def _with_content_hash(packed: DataFrame, seed: int) -> DataFrame:
    """Hash each row's content and duplicate index into ``draw``. Duplicates are counted rather than shuffled."""
    counts = packed.groupBy(F.sha2(F.to_json("row"), 256).alias("content"))
    counts = counts.agg(F.first("row").alias("row"), F.count("*").alias("copies"))
    chunks = counts.withColumn(
        "first", F.expr(f"explode(sequence(0, copies - 1, {COPIES_PER_TASK}))")
    )
    is_skewed = F.col("copies") > COPIES_PER_TASK
    chunks = chunks.filter(~is_skewed).unionByName(
        chunks.filter(is_skewed).repartition("content", "first")
    )
    copy_index = F.explode(
        F.sequence("first", F.least(F.col("first") + COPIES_PER_TASK, "copies") - 1)
    )
    return chunks.withColumn("copy", copy_index).select(
        "row", F.xxhash64(F.lit(seed), "content", "copy").alias("draw")
    )
