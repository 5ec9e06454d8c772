"""Cross-fitting: every parcel is scored by a model trained only on parcels from the other folds.

The models for all folds are fitted together. Statistics are aggregated once per fold, and each model then sums
those of its training folds.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 10


def with_fold(parcels: DataFrame) -> DataFrame:
    """Add a deterministic ``fold`` column by hashing the parcel number."""
    return parcels.withColumn(
        "fold", F.expr(f"int(pmod(xxhash64(parcel_number), {FOLDS}))")
    )


def per_fold_array(statistic: Callable[[int, str], str]) -> Column:
    """Build an array with one statistic for each fold's model.

    ``statistic`` takes the held-out fold and a SQL predicate for the training rows, and returns a SQL expression.
    """
    return F.expr(
        f"array({', '.join(statistic(fold, f'fold != {fold}') for fold in range(FOLDS))})"
    )


def log_bin(value_expr: str, bins_per_doubling: float) -> Column:
    """Bin a positive value on a log scale. Null and non-positive values carry no size information and share one bin."""
    return F.expr(f"coalesce(floor(log2({value_expr}) * {bins_per_doubling}), -1000L)")
