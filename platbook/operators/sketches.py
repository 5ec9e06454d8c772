"""Approximate column statistics from fixed-size sketches, for when exact statistics are too expensive.

Each task builds sketches from its own rows, and only the sketches are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.operators.profiling import NAME_COLUMN, unpivot_columns
from platbook.operators.quantiles import QUARTILES

# 2 ** 14 registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14


def approx_quartiles(
    frame: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Compute each column's exact count, min and max, and quartiles with rank error at most ``rank_error * count``."""
    # Reserve half of the error budget for merging the per-task sketches.
    accuracy = math.ceil(2 / rank_error)
    summaries = [
        F.struct(
            F.lit(name).alias(NAME_COLUMN),
            F.expr(f"count(`{name}`) as count"),
            F.expr(f"double(min(`{name}`)) as min"),
            F.expr(
                f"percentile_approx(double(`{name}`), array(0.25, 0.5, 0.75), {accuracy}) as quartiles"
            ),
            F.expr(f"double(max(`{name}`)) as max"),
        )
        for name in columns
    ]
    column_stats = frame.agg(F.array(*summaries).alias("columns")).select(
        F.inline("columns")
    )
    quartiles = (
        f"quartiles[{index}] as {name}" for index, name in enumerate(QUARTILES)
    )
    return column_stats.selectExpr(NAME_COLUMN, "count", "min", *quartiles, "max")


def build_distinct_sketches(
    frame: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact non-null ``count`` and a HyperLogLog ``sketch`` for each group and column."""
    grouped = unpivot_columns(frame, columns, "string", group_cols).groupBy(
        NAME_COLUMN, *group_cols
    )
    return grouped.agg(
        F.count("value").alias("count"),
        F.hll_sketch_agg("value", DISTINCT_PRECISION).alias("sketch"),
    )


def estimate_distinct(sketches: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge sketches into coarser groups and estimate distinct counts. A value in several sketches counts once."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy(NAME_COLUMN, *group_cols).agg(
        F.sum("count").alias("count"), estimate.alias("approx_unique")
    )


def find_frequent_values(
    frame: DataFrame, columns: Sequence[str], support: float, error: float
) -> DataFrame:
    """Find each column's values with a relative frequency of at least ``support``, and none below ``support - error``.

    The error in ``approx_freq`` is less than ``error / 2`` times the column's exact ``count``.
    """
    # A frequent-items sketch that tracks k items has an error below 3.5 / k times the count.
    max_tracked = math.ceil(7 / error)
    threshold = support - error / 2
    values = unpivot_columns(frame, columns, "string").filter("value is not null")
    top_k = F.expr(
        f"approx_top_k(value, {math.ceil(1 / (support - error))}, {max_tracked})"
    )
    columns = values.groupBy(NAME_COLUMN).agg(
        F.count("*").alias("count"), top_k.alias("leaders")
    )
    candidates = columns.select(
        NAME_COLUMN, "count", F.inline("leaders").alias("value", "approx_freq")
    )
    return candidates.filter(F.col("approx_freq") >= F.col("count") * threshold).select(
        NAME_COLUMN, "value", "count", "approx_freq"
    )
