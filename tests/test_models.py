"""Test model accuracy on held-out parcels and years, and check for data leakage."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from platbook.plans import predictions
from platbook.statements import load_statement
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import archive, read_rows, write_tables

RECORDS_SQL = f"({load_statement('records_with_use')})"
LATEST_RECORDS_SQL = (
    f"(FROM {RECORDS_SQL} QUALIFY year = max(year) OVER (PARTITION BY parcel_number))"
)
SCORED_ROWS_SQL = {
    "predict_delinquency": f"""
        SELECT parcel_number, year, total_unpaid > 0 AS delinquent FROM {RECORDS_SQL}
        QUALIFY lag(year) OVER (PARTITION BY parcel_number ORDER BY year) = year - 1
            AND year >= 2020 AND total_unpaid IS NOT NULL""",
    "estimate_assessed_value": f"SELECT parcel_number, year, dept_rev_val FROM {LATEST_RECORDS_SQL}",
    "classify_land_use": f"SELECT parcel_number, year, land_use FROM {LATEST_RECORDS_SQL}",
    "cluster_parcels": f"""
        SELECT parcel_number, acreage, homesite_val, dwelling_val FROM {LATEST_RECORDS_SQL}
        WHERE acreage >= 0 AND homesite_val >= 0 AND dwelling_val >= 0""",
}


def write_modified_copy(data_dir, output_dir, predicate, **values) -> str:
    rows = [
        row | values if predicate(row) else row
        for row in read_rows(data_dir, "record_archive")
    ]
    return write_tables(
        output_dir,
        record_archive=rows,
        property_classes=read_rows(data_dir, "property_classes"),
    )


@pytest.mark.parametrize("job", SCORED_ROWS_SQL)
def test_every_row_gets_a_valid_score(spark, data_dir, job):
    result = getattr(predictions, job)(spark, data_dir)
    rows = collect_rows(result)
    land_uses = {row["land_use"] for row in read_rows(data_dir, "property_classes")}
    is_valid = {
        "probability": lambda score: 0 < score < 1,
        "estimate": lambda score: 0 < score < np.inf,
        "predicted_use": lambda score: score in land_uses,
        "cluster": lambda score: score in range(6),
    }[result.columns[-1]]
    assert all([is_valid(row.pop(result.columns[-1])) for row in rows])
    assert_same_rows(rows, run_sql(SCORED_ROWS_SQL[job], data_dir))


def test_delinquency_model_is_accurate_without_temporal_leakage(
    spark, sample_dir, tmp_path
):
    def get_scores(data_dir):
        result = predictions.predict_delinquency(spark, data_dir)
        return result.where("year <= 2021").sort("parcel_number", "year").toPandas()

    scored = get_scores(sample_dir)
    labels = scored.delinquent
    positives = scored.delinquent.sum()
    auc = (
        scored.probability.rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * (~labels).sum())
    assert auc >= 0.72
    assert ((scored.probability - labels) ** 2).mean() < labels.var(ddof=0)

    overrides = {
        "sale_status": "Forfeited",
        "dwelling_val": "0",
        "total_unpaid": "9,999.00",
    }
    rescored = get_scores(
        write_modified_copy(
            sample_dir, tmp_path, lambda row: row["year"] >= 2021, **overrides
        )
    )
    assert rescored.probability.tolist() == scored.probability.tolist()


def test_assessed_value_model_is_accurate_without_target_leakage(
    spark, sample_dir, tmp_path
):
    scored = (
        predictions.estimate_assessed_value(spark, sample_dir)
        .where("dept_rev_val > 0")
        .toPandas()
    )
    values = scored.dept_rev_val.astype(float)
    assert (
        np.log(scored.estimate / values).abs().median()
        <= 0.6 * np.log(values.median() / values).abs().median()
    )

    parcel = scored.parcel_number.min()
    modified_dir = write_modified_copy(
        sample_dir,
        tmp_path,
        lambda row: row["parcel_number"] == parcel,
        dept_rev_val="9,000,000",
    )
    before = scored.set_index("parcel_number").estimate
    after = (
        predictions.estimate_assessed_value(spark, modified_dir)
        .toPandas()
        .set_index("parcel_number")
        .estimate
    )
    assert after[parcel] == pytest.approx(before[parcel], rel=1e-12)
    assert (after / before).max() > 1.01


def test_land_use_model_is_accurate_without_target_leakage(spark, sample_dir, tmp_path):
    scored = [
        row
        for row in predictions.classify_land_use(spark, sample_dir).collect()
        if row.land_use
    ]
    baseline_errors = len(scored) - max(
        Counter(row.land_use for row in scored).values()
    )
    assert (
        sum(row.predicted_use != row.land_use for row in scored) <= baseline_errors / 2
    )

    # Make the parcel an outlier, so any model trained on it would predict the parcel's own label.
    parcel = scored[0].parcel_number
    outlier_features = {"acreage": "90000", "homesite_val": "0", "dwelling_val": "3"}
    predicted_uses = set()
    for code in ("0080", "0090"):
        overrides = {**outlier_features, "property_class": code}
        modified_dir = write_modified_copy(
            sample_dir,
            tmp_path / code,
            lambda row: row["parcel_number"] == parcel,
            **overrides,
        )
        result = predictions.classify_land_use(spark, modified_dir)
        predicted_uses.add(
            result.where(result.parcel_number == parcel).first().predicted_use
        )
    assert len(predicted_uses) == 1


def test_clusters_are_compact_and_match_nearest_centroid(spark, sample_dir):
    scored = predictions.cluster_parcels(spark, sample_dir).toPandas()
    log_features = np.log1p(
        scored[["acreage", "homesite_val", "dwelling_val"]].astype(float)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(scored.cluster).mean()
    distances = pd.DataFrame(
        {
            cluster: ((points - centroid) ** 2).sum(axis=1)
            for cluster, centroid in centroids.iterrows()
        }
    )

    assert list(centroids.index) == list(range(6))
    assert (
        (points - centroids.loc[scored.cluster].to_numpy()) ** 2
    ).sum().sum() <= 0.2 * (points**2).sum().sum()
    assert (distances.idxmin(axis=1) == scored.cluster).mean() >= 0.95


@pytest.mark.parametrize("sizes", [["1"], ["1", "1", "40", "900"]])
def test_fewer_distinct_parcels_than_clusters(spark, tmp_path, sizes):
    rows = [
        {"parcel_number": str(i), "year": 2020, "acreage": acres}
        for i, acres in enumerate(sizes)
    ]
    result = predictions.cluster_parcels(
        spark, write_tables(tmp_path, record_archive=archive(rows))
    ).collect()
    assert len(result) == len(sizes)
    assignments = {(row.acreage, row.cluster) for row in result}
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == len(set(sizes))
    )
