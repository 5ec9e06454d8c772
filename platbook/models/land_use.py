"""Predict a parcel's land use from its size and assessed values.

Parcels are first grouped by ``kind``, which records the assessment components they have: site, buildings, farmland.
Within each kind, a naive Bayes model classifies parcels by their binned size and values. The model consists only of
counts, so fitting takes one aggregation and gives the same result regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.analysis.dimensions import with_land_use
from platbook.models.folds import per_fold_array, log_bin, with_fold
from platbook.operators.sizing import lookup_join
from platbook.records.history import get_latest_records
from platbook.sources.workspace import checkpoint

# Pseudocount added to each bin, distributed across land uses according to the prior of its kind.
SMOOTHING = 2.0
# Pseudocount added to each land use within a kind, so that no land use has zero probability.
PRIOR_PARCELS = 0.1


def predict_uses(records: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the actual ``land_use`` and an out-of-fold ``predicted_use`` for each parcel's latest record.

    A parcel's own class never leaks into its prediction.
    """
    parcel_cols = ("parcel_number", "year", "land_use")
    kind = F.expr(
        "struct(homesite_val > 0, dwelling_val > 0, dept_rev_val > homesite_val + dwelling_val) as kind"
    )
    parcels = with_fold(with_land_use(get_latest_records(records), classes))
    parcels = checkpoint(
        parcels.select(
            *parcel_cols, "fold", kind, F.array(*_feature_bins()).alias("bands")
        )
    )
    features = parcels.select("*", F.posexplode("bands").alias("feature", "band"))

    bin_keys = ["kind", "feature", "band"]
    train_counts = per_fold_array(
        lambda _, train_filter: f"count_if({train_filter})"
    ).alias("seen")
    use_counts = (
        features.filter("land_use is not null")
        .groupBy(*bin_keys, "land_use")
        .agg(train_counts)
    )
    # The map has at most one entry per land use in the code list.
    counts = use_counts.groupBy(*bin_keys).agg(
        F.expr("map_from_entries(collect_list(struct(land_use, seen))) as seen")
    )

    land_uses = classes.agg(F.sort_array(F.collect_set("land_use"))).scalar()
    bin_counts = F.expr("transform(uses, use -> coalesce(seen[use][fold], 0))")
    feature_counts = (
        lookup_join(features, counts, bin_keys)
        .withColumn("uses", land_uses)
        .groupBy(*parcel_cols)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("feature", bin_counts.alias("votes")))
            )["votes"].alias("votes")
        )
    )
    prediction = F.expr(
        "element_at(uses, int(array_position(scores, array_max(scores)))) as predicted_use"
    )
    return (
        _with_scores(feature_counts)
        .withColumn("uses", land_uses)
        .select(*parcel_cols, prediction)
    )


def _feature_bins() -> list[Column]:
    """Return a parcel's binned features. The first is constant, so its counts are the totals for the parcel's kind."""
    return [
        F.lit(0),
        log_bin("acreage", 1),
        log_bin("homesite_val", 2),
        log_bin("dwelling_val", 2),
        log_bin("try_divide(double(homesite_val), acreage)", 2),
        log_bin("try_divide(double(dwelling_val), homesite_val)", 1),
        F.expr("int(tax_status <=> 'EXEMPT')"),
    ]


def _with_scores(feature_counts: DataFrame) -> DataFrame:
    """Add the unnormalized log-probability of each land use from ``votes``, the counts per bin and land use."""
    kind_total = f"aggregate(votes[0], 0d, (sum, n) -> sum + n + {PRIOR_PARCELS})"
    prior = f"transform(votes[0], n -> (n + {PRIOR_PARCELS}) / in_kind)"
    score_update = f"transform(scores, (score, use) -> score + ln(band[use] / prior[use] + {SMOOTHING}))"
    scores = f"aggregate(slice(votes, 2, size(votes)), transform(prior, p -> ln(p)), (scores, band) -> {score_update})"
    return (
        feature_counts.withColumn("in_kind", F.expr(kind_total))
        .withColumn("prior", F.expr(prior))
        .withColumn("scores", F.expr(scores))
    )
