"""Join strategy and partition sizing based on measured data size rather than estimates."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from platbook.sources.workspace import checkpoint

# Broadcast a table only up to this size, and only if the driver heap is larger by at least the ratio below.
BROADCAST_BYTES = 64 << 20
HEAP_TO_BROADCAST_RATIO = 64
# A join key is hot if it has more rows than one task should process. Only the top MAX_HOT_KEYS need salting:
# any other key accounts for less than 0.1% of all rows.
HOT_KEY_ROWS = 500_000
MAX_HOT_KEYS = 1000
# Task startup overhead exceeds the cost of reading this many bytes.
LEAST_TASK_BYTES = 1 << 20


class SizedFrame(NamedTuple):
    """A checkpointed DataFrame with its row count and approximate in-memory size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int

    def fits_broadcast(self) -> bool:
        """Return whether the DataFrame is small enough to broadcast."""
        return self.bytes <= broadcast_limit(self.frame.sparkSession)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast in bytes."""
    return min(
        BROADCAST_BYTES,
        spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
        // HEAP_TO_BROADCAST_RATIO,
    )


def checkpoint_and_measure(frame: DataFrame) -> SizedFrame:
    """Checkpoint a DataFrame, measure it in the same pass, and coalesce its partitions to suit that size."""
    size_exprs = [str(16 * (1 + len(frame.columns)))]
    for field in frame.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0L)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(octet_length(cast(`{field.name}` as string)), 0L)"
            )
    observation = Observation()
    checkpointed = checkpoint(
        frame.observe(
            observation,
            F.expr("count(1) as rows"),
            F.expr(f"sum({'+'.join(size_exprs)}) as bytes"),
        )
    )
    row_count = observation.get["rows"]
    total_bytes = observation.get["bytes"] or 0
    return SizedFrame(
        checkpointed.coalesce(1 + total_bytes // LEAST_TASK_BYTES),
        row_count,
        total_bytes,
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame | SizedFrame,
    join_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key, handling skewed join keys.

    The table is broadcast if it is small enough. Otherwise hot keys are salted, which takes an extra pass to count
    keys, so ``rows`` should be a scan or a checkpoint. ``how`` must be a join type that drops unmatched lookup rows:
    ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    table = table if isinstance(table, SizedFrame) else checkpoint_and_measure(table)
    if table.fits_broadcast():
        return rows.join(F.broadcast(table.frame), list(join_keys), how)
    return salted_join(rows, table.frame, join_keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``lookup_join`` without checkpointing or broadcasting the table. Uses a plain join if no key is hot.

    Each hot key's rows are spread over as many salt buckets as needed, and its lookup row is replicated to each.
    """
    # Compare keys as structs so that null, which is often the hottest key, is salted too.
    key_struct = F.struct(*join_keys)
    bucket_counts = (
        rows.groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / HOT_KEY_ROWS).alias("_tasks"))
        .filter("_tasks > 1")
    )
    hot_keys = checkpoint_and_measure(
        bucket_counts.orderBy(F.desc("_tasks"))
        .limit(MAX_HOT_KEYS)
        .select(key_struct.alias("_key"), "_tasks")
    )
    if hot_keys.rows == 0:
        return rows.join(table, list(join_keys), how)

    def add_salt(frame: DataFrame, salt_expr: str) -> DataFrame:
        joined = frame.join(
            F.broadcast(hot_keys.frame), key_struct == F.col("_key"), "left"
        ).fillna(1, "_tasks")
        return joined.withColumn("_salt", F.expr(salt_expr)).drop("_key", "_tasks")

    # Salt by partition id because, unlike a random number, it is stable across task retries.
    salted_rows = add_salt(rows, "spark_partition_id() % _tasks")
    replicated_table = add_salt(table, "explode(sequence(0, _tasks - 1))")
    return salted_rows.join(replicated_table, [*join_keys, "_salt"], how).drop("_salt")
