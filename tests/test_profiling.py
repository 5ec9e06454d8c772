"""Test shuffle volume and edge-case handling in column profiling, using synthetic rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from platbook.operators import profiling, quantiles
from platbook.plans import profiles
from platbook.statements import load_statement
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import add_file


def count_shuffled_rows(spark, action) -> int:
    """Run an action and return the number of shuffle records written by its jobs."""
    sc = spark.sparkContext
    tracker = sc.statusTracker()
    listener_bus = sc._jsc.sc().listenerBus()
    status_store = sc._jsc.sc().statusStore()
    listener_bus.waitUntilEmpty()
    prior_job_ids = set(tracker.getJobIdsForGroup())
    action()
    listener_bus.waitUntilEmpty()
    stages = {
        stage
        for job in set(tracker.getJobIdsForGroup()) - prior_job_ids
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


def test_values_far_from_quartiles_are_not_shuffled(spark):
    amounts_df = spark.range(100_000, numPartitions=4).selectExpr(
        "exp(id / 10000) as amount"
    )
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: profiling.profile_numeric(amounts_df, ["amount"]).collect()
        )
        < 20_000
    )


def test_binned_summary_matches_numeric_summary_on_edge_cases(spark, request):
    def replace_nans(summary_df):
        return summary_df.withColumns(
            {name: F.nanvl(name, F.lit(-12345.0)) for name in summary_df.columns[2:]}
        )

    rng = random.Random(1)
    groups = {
        f"size {size}": [3.0**power for power in range(size)] for size in range(20)
    }
    groups[None] = [0.0] * 400 + [rng.lognormvariate(0, 3) for _ in range(1600)]
    groups["both signs"] = [
        -0.0,
        0.0,
        *(round(rng.gauss(5, 50), 1) for _ in range(999)),
    ]
    groups["all alike"] = [0.1] * 30
    groups["far from zero"] = [1e12 + rng.randrange(100) for _ in range(300)]
    groups["infinite"] = [-math.inf, math.inf, *map(float, range(50))]
    groups["not a number"] = [math.nan, math.inf, *map(float, range(50))]
    groups["a sum that overflows"] = [1.0, *[1e307] * 20, *[1e308] * 80]
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "name string, value double")
    expected = collect_rows(
        replace_nans(
            quantiles.numeric_summary(quantiles.count_values(df, ["name"]), ["name"])
        )
    )
    assert_same_rows(replace_nans(quantiles.binned_summary(df, ["name"])), expected)
    assert quantiles.binned_summary(df.filter("name = 'absent'"), ["name"]).isEmpty()
    request.getfixturevalue("as_if_large")
    assert_same_rows(replace_nans(quantiles.binned_summary(df, ["name"])), expected)


def test_parcel_numbers_are_shuffled_only_for_deduplication(spark, tmp_path):
    records = [
        {"record_no": i, "parcel_number": f"{i:011d}", "year": 2024}
        for i in range(5000)
    ]
    add_file(tmp_path, "record_archive", records)
    assert (
        5000
        <= count_shuffled_rows(
            spark, profiles.profile_categorical(spark, str(tmp_path)).collect
        )
        < 5500
    )


@pytest.mark.parametrize("job", ["profile_categorical", "profile_numeric"])
def test_profiles_handle_malformed_duplicate_and_missing_keys(spark, tmp_path, job):
    parcels_by_year = {
        2019: ["007", "007", " 007 ", "07", "7", "008", "010"],
        2020: ["9", "10", "100", "11"],
        2021: ["000", "0", "00", "001"],
        2022: ["012", "011X", "013", "X"],
        2023: ["9" * 18, "9" * 19, "9" * 17 + "8", "0" * 30],
        2024: ["+1", "-1", "1", "1.0", "1 2", "١٢"],
        2025: [None, "", "N/A"],
        None: ["5", "5", "3", None],
    }
    keys = [
        {"year": year, "parcel_number": parcel}
        for year, parcels in parcels_by_year.items()
        for parcel in parcels
    ]
    fields = [
        {"owner": "12", "total_tax": "12"},
        {"owner": "", "total_tax": "-3.50"},
        {},
    ]
    add_file(
        tmp_path,
        "record_archive",
        [{"record_no": i, **key, **fields[i % 3]} for i, key in enumerate(keys)],
    )
    assert_same_rows(
        getattr(profiles, job)(spark, str(tmp_path)),
        run_sql(load_statement(job), tmp_path),
    )
