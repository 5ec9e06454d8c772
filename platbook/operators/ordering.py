"""Order-dependent operators that avoid moving a whole table or group into a single task.

Rows are range-partitioned into roughly equal partitions that are processed independently. Only a summary of
each partition, such as its row count or last row, is passed to later partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platbook.operators.columns import constant
from platbook.sources.workspace import checkpoint

RANGE_COLUMN = "_range"


def with_range_id(frame: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` and add each row's partition id as ``RANGE_COLUMN``.

    Range boundaries are sampled and vary between runs, so the result is checkpointed to keep them stable.
    """
    return checkpoint(
        frame.repartitionByRange(*order).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
    )


def with_position(
    frame: DataFrame, order: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a consecutive 0-based row index in the given order. Return the DataFrame and its row count."""
    ordered = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = checkpoint(
        ordered.withColumns(
            {
                RANGE_COLUMN: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    # Collect one row per partition. Generated ids are consecutive within a partition.
    range_stats = sorted(
        partitioned.groupBy(RANGE_COLUMN).agg(F.count("*"), F.min(output_col)).collect()
    )
    starts = [0, *accumulate(size for _, size, _ in range_stats)]
    offsets = {
        range_id: start - first_id
        for start, (range_id, _, first_id) in zip(starts, range_stats)
    }
    offset = F.get(
        constant(
            list(map(offsets.get, range(max(offsets, default=0) + 1))), "array<bigint>"
        ),
        RANGE_COLUMN,
    )
    return (
        partitioned.withColumn(output_col, F.col(output_col) + offset).drop(
            RANGE_COLUMN
        ),
        starts[-1],
    )


def with_offset(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Add a running total of ``amount_col`` per group, excluding the current row. Scales to groups of any size.

    The input is read twice, so it should be a scan or a checkpoint. With no keys, all rows form one group.
    """

    def sum_preceding(window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(amount_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    partitioned = with_range_id(frame, [*keys, *order]).withColumn(
        "_part", F.struct(RANGE_COLUMN, *keys)
    )
    totals = partitioned.groupBy("_part", RANGE_COLUMN, *keys).agg(
        F.sum(amount_col).alias(amount_col)
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    carryover = totals.select(
        "_part",
        sum_preceding(Window.partitionBy(*keys).orderBy(RANGE_COLUMN)).alias(
            "_carried"
        ),
    )
    joined = partitioned.join(
        F.broadcast(carryover.filter("_carried != 0")), "_part", "left"
    )
    offset = F.coalesce("_carried", F.lit(0)) + sum_preceding(
        Window.partitionBy("_part").orderBy(*order)
    )
    return joined.select(*frame.columns, offset.alias(output_col))


def with_previous(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add the previous row in each group as a struct column, which is null for the group's first row.

    Equivalent to ``lag``, but scales to groups of any size. ``order`` must be unique within a group.
    """
    row = F.struct(*frame.columns)
    partitioned = with_range_id(frame, [*keys, *order])
    # Copy each partition's last row into the next partition if that one starts with the same group.
    sort_key = F.struct(*keys, *order)
    boundaries = partitioned.groupBy(RANGE_COLUMN).agg(
        F.array(F.min_by(row, sort_key), F.max_by(row, sort_key)).alias("_ends")
    )
    boundaries = boundaries.select(
        RANGE_COLUMN, F.posexplode("_ends").alias("_end", "_row")
    ).select(RANGE_COLUMN, "_end", "_row.*")
    next_range = F.lead(RANGE_COLUMN).over(
        Window.partitionBy(*keys).orderBy(RANGE_COLUMN, "_end")
    )
    carryover = (
        boundaries.withColumn(RANGE_COLUMN, next_range)
        .filter(f"_end = 1 and {RANGE_COLUMN} is not null")
        .drop("_end")
    )
    combined = partitioned.withColumn("_own", F.lit(True)).unionByName(
        carryover, allowMissingColumns=True
    )
    window = Window.partitionBy(RANGE_COLUMN, *keys).orderBy(*order)
    return (
        combined.withColumn(output_col, F.lag(row).over(window))
        .filter("_own")
        .select(*frame.columns, output_col)
    )


def get_latest_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, with optional aggregates over all rows of that key.

    Each task keeps only its latest row per key before the shuffle, so hot keys do not cause skew.
    Rows with the same key that tie on ``order`` must be exact duplicates.
    """
    if aggregates:
        latest_row = F.max_by(
            F.struct(*(name for name in frame.columns if name not in keys)),
            F.struct(*order),
        )
        grouped = frame.groupBy(*keys).agg(latest_row.alias("_row"), *aggregates)
        return grouped.select(*keys, "_row.*", *grouped.columns[len(keys) + 1 :])
    # Spark plans "rank = 1" as a partial group limit below the exchange. Unlike a struct, this allows column pruning.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*map(F.desc, order)))
    return frame.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def assign_batches(
    frame: DataFrame, order: Sequence[str], num_batches: int
) -> DataFrame:
    """Split rows into ``num_batches`` consecutive batches, adding ``batch_no`` and the 1-based position ``key_pos``.

    For ``n`` rows, batch ``i`` ends at position ``floor(n * i / num_batches)``, so sizes differ by at most one.
    """
    indexed, row_count = with_position(frame, order, "key_pos")
    batch_no = F.expr(
        f"({num_batches} * (key_pos + 1) + {row_count - 1}) div {max(row_count, 1)}"
    ).cast("int")
    return indexed.withColumns({"key_pos": F.col("key_pos") + 1, "batch_no": batch_no})
