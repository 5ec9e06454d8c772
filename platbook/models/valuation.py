"""Estimate a parcel's assessed value from other parcels.

The log value is modeled as a sum of group effects, fitted from the coarsest grouping to the finest. Each effect is
the group's mean residual after the earlier effects, shrunk towards zero for small groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.keys import extract_block
from platbook.models.folds import FOLDS, per_fold_array, log_bin, with_fold
from platbook.operators.sizing import lookup_join
from platbook.records.history import get_latest_records
from platbook.sources.workspace import checkpoint

GROUPINGS = (
    ("property_class",),
    ("township", "year"),
    ("property_class", "size_band"),
    ("block",),
)
# Pseudocount of zero-residual parcels added to each group to shrink its effect.
SHRINKAGE = 2
# Log residuals are clipped to this magnitude to limit the influence of data entry errors.
MAX_RESIDUAL = 3.0


def estimate_values(records: DataFrame) -> DataFrame:
    """Return an out-of-fold ``estimate`` of ``dept_rev_val`` for each parcel's latest record.

    A parcel's own assessed amounts never leak into its estimate.
    """
    parcels = with_fold(get_latest_records(records)).select(
        *(
            "parcel_number",
            "year",
            "dept_rev_val",
            "property_class",
            "township",
            "fold",
        ),
        extract_block("parcel_number").alias("block"),
        log_bin("acreage", 1).alias("size_band"),
        F.ln("dept_rev_val").alias("observed"),
    )
    parcels = checkpoint(parcels)
    means = parcels.agg(
        per_fold_array(
            lambda _, train_filter: f"coalesce(avg(if({train_filter}, observed, null)), 0)"
        )
    )
    fitted = parcels.withColumn("fit", checkpoint(means).scalar())
    for grouping in GROUPINGS:
        fitted = _add_effect(fitted.withColumn("group", F.struct(*grouping)))
    return fitted.selectExpr(
        "parcel_number", "year", "dept_rev_val", "exp(fit[fold]) as estimate"
    )


def _add_effect(fitted: DataFrame) -> DataFrame:
    """Add each parcel's ``group`` effect to its ``fit`` array, which holds one prediction for each fold's model."""

    def build_effect_sql(fold: int, train_filter: str) -> str:
        residual = (
            f"greatest(least(observed - fit[{fold}], {MAX_RESIDUAL}), {-MAX_RESIDUAL})"
        )
        return f"sum(if({train_filter}, {residual}, 0)) / (count_if({train_filter}) + {SHRINKAGE})"

    effects = (
        fitted.filter("observed is not null")
        .groupBy("group")
        .agg(per_fold_array(build_effect_sql).alias("effect"))
    )
    effect_or_zero = F.coalesce("effect", F.array_repeat(F.lit(0.0), FOLDS))
    updated_fit = F.zip_with("fit", effect_or_zero, lambda fit, effect: fit + effect)
    return (
        lookup_join(fitted, effects, ["group"])
        .withColumn("fit", updated_fit)
        .drop("group", "effect")
    )
