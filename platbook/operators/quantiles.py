"""Exact quartiles and moments for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module computes value counts
first and ranks them by range partition, so no task processes more than one range of a large group.
For high-cardinality data, ``binned_summary`` pre-aggregates the values that are far from every quartile.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.operators.ordering import RANGE_COLUMN, with_range_id
from platbook.operators.sizing import SizedFrame, lookup_join, checkpoint_and_measure
from platbook.sources.workspace import checkpoint

# Up to this many distinct values across all groups, range partitioning costs more than it saves.
DIRECT_ROWS = 1_000_000
# Bin width on a log scale. Narrower bins shuffle fewer individual values but more bin aggregates.
BIN_WIDTH = 0.1

QUARTILES = ("p25", "p50", "p75")


def count_values(
    frame: DataFrame, keys: Sequence[str], value: Column | str = "value"
) -> SizedFrame:
    """Return each group's distinct values, including null, as ``value`` and their counts as ``n``."""
    value = F.col(value) if isinstance(value, str) else value
    return checkpoint_and_measure(
        frame.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("n"))
    )


def numeric_summary(
    counts: SizedFrame, keys: Sequence[str], aggregated_bins: DataFrame | None = None
) -> DataFrame:
    """Compute ``count``, ``mean``, sample ``std``, ``min``, quartiles and ``max`` per group from value counts.

    Nulls are ignored. Quartiles are interpolated linearly at the 0-based sorted position ``p * (count - 1)``
    using the values' own data type, so results for decimals are exact.

    Each row of ``aggregated_bins`` summarizes ``n`` more values of a ``group`` that determine no quartile, min or max.
    It holds their mean as ``value``, their sum as ``mass`` and their sum of squared deviations as ``scatter``.
    """
    weight = F.expr("if(value is null, 0, n)")
    values = counts.frame.select(
        F.struct(*keys).alias("group"), "value", weight.alias("n")
    )
    values = values.withColumn("mass", F.expr("n * double(value)"))
    sum_of_squares = "sum(n * pow(double(value) - mean, 2))"
    if aggregated_bins is not None:
        values = values.unionByName(aggregated_bins, allowMissingColumns=True)
        sum_of_squares += " + coalesce(sum(scatter), 0)"
    ranked = (
        _with_ranks(values, "value")
        if counts.rows <= DIRECT_ROWS
        else _with_ranks_by_range(values)
    )
    summary = ranked.groupBy("group").agg(
        F.expr("sum(n) as count"),
        F.expr("max(mean) as mean"),
        F.expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) as std"),
        F.expr("min(value) as min"),
        *(
            _quartile(quartile).alias(name)
            for quartile, name in enumerate(QUARTILES, 1)
        ),
        F.expr("max(value) as max"),
    )
    return summary.select("group.*", *summary.columns[1:])


def binned_summary(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``numeric_summary`` for the doubles in ``value``, shuffling only those near a quartile, min or max.

    Values are binned, and the bin counts identify exactly which bins contain those positions. Only aggregates are
    needed for the other bins. The input is read twice, so it should be a scan or a checkpoint.
    """
    bin_keys = ["group", "band"]
    values = frame.select(
        F.struct(*keys).alias("group"), _value_bin("value").alias("band"), "value"
    )
    bin_stats = values.groupBy(*bin_keys).agg(
        F.expr("count(value) as n"),
        F.expr("sum(value) as mass"),
        F.expr("count(value) * var_pop(value) as scatter"),
    )
    # Interpolation needs both adjacent values, which may be in different bins.
    contains_quantile = " or ".join(
        f"{quartile} * (size - 1) between 4 * before - 3 and 4 * (before + n) - 1"
        for quartile in range(5)
    )
    # If rounding moves a mean outside its own bin, it would be ranked incorrectly.
    can_aggregate = F.isnull("band") | (
        ~F.expr(contains_quantile) & (_value_bin("value") == F.col("band"))
    )
    bins = (
        _with_ranks(bin_stats, "band")
        .withColumn("value", F.try_divide("mass", "n"))
        .withColumn("pooled", can_aggregate)
    )
    bins = checkpoint(bins)
    candidates = lookup_join(
        values, bins.filter("not pooled").select(*bin_keys), bin_keys, "left_semi"
    )
    aggregated_bins = bins.filter("pooled").select(
        "group", "value", "n", "mass", "scatter"
    )
    return numeric_summary(
        count_values(candidates.select("group.*", "value"), keys), keys, aggregated_bins
    )


def _value_bin(value: str) -> Column:
    """Map a value to its log-scale bin. The mapping is monotonically non-decreasing, including infinity and NaN."""
    return F.signum(value) * F.rint(F.log1p(F.abs(value)) / BIN_WIDTH)


def _with_ranks(counts: DataFrame, order: str) -> DataFrame:
    """Add the count of preceding values in the group as ``before``, plus the group's ``size`` and ``mean``."""
    window = Window.partitionBy("group").orderBy(order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = F.sum("n").over(full_window)
    rank = F.sum("n").over(running_window) - F.col("n")
    return counts.withColumns(
        {
            "before": rank,
            "size": size,
            "mean": F.try_divide(F.sum("mass").over(full_window), size),
        }
    )


def _with_ranks_by_range(values: DataFrame) -> DataFrame:
    """Rank large groups like ``_with_ranks``, sorting only the ranges that contain a quartile.

    In other ranges, every value gets the rank of the range's first value, keeping it on the correct side of each quartile.
    """
    partitioned = with_range_id(values, ["group", "value"])
    range_stats = _with_ranks(
        partitioned.groupBy("group", RANGE_COLUMN).agg(
            F.sum("n").alias("n"), F.sum("mass").alias("mass")
        ),
        RANGE_COLUMN,
    )
    contains_quartile = " or ".join(
        f"{quartile} * (size - 1) between 4 * before and 4 * (before + n)"
        for quartile in (1, 2, 3)
    )
    flagged_ranges = range_stats.withColumn(
        "holds_quartile", F.expr(contains_quartile)
    ).drop("n", "mass")
    joined = lookup_join(partitioned, flagged_ranges, ["group", RANGE_COLUMN], "inner")
    running_window = (
        Window.partitionBy("group", RANGE_COLUMN)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exact_rank = F.col("before") + F.sum("n").over(running_window) - F.col("n")
    return (
        joined.filter("holds_quartile")
        .withColumn("before", exact_rank)
        .union(joined.filter("not holds_quartile"))
    )


def _quartile(quartile: int) -> Column:
    """Build the aggregate for quantile ``quartile / 4``. Positions are scaled by 4 to keep them integers."""
    lower = f"max(if(4 * before <= {quartile} * (size - 1), value, null))"
    upper = f"min(if(4 * (before + n - 1) >= {quartile} * (size - 1), value, null))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * int({quartile} * (sum(n) - 1) % 4) / 4"
    )
