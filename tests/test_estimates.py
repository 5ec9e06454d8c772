"""Tests that sketches stay within their error bounds and sampled rows match the source table."""

from collections import Counter

import pytest

from platbook.operators import sketches
from platbook.plans import profiles
from platbook.schema import AMOUNT_COLUMNS
from platbook.statements import load_statement
from tests.support.compare import collect_rows, run_sql
from tests.support.tables import read_rows


@pytest.fixture
def typed(data_dir) -> list[dict]:
    return run_sql(load_statement("typed_records"), data_dir)


def get_non_null_values(rows: list[dict], column: str, year: int | None = None) -> list:
    return [
        row[column]
        for row in rows
        if row[column] is not None and year in (None, row["year"])
    ]


def test_approx_quartiles(spark, data_dir, typed):
    result = profiles.approx_quartiles(spark, data_dir).collect()
    assert sorted(row.column_name for row in result) == sorted(AMOUNT_COLUMNS)
    for column, count, min_value, *quartiles, max_value in result:
        values = [float(value) for value in get_non_null_values(typed, column)]
        assert (count, min_value, max_value) == (
            len(values),
            min(values, default=None),
            max(values, default=None),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * count - 1
            )


def test_approx_distinct_counts(spark, data_dir, typed):
    result = profiles.approx_distinct_counts(spark, data_dir).collect()
    assert len(result) == 4 * (len({row["year"] for row in typed}) + 1)
    for column, year, count, estimate in result:
        values = get_non_null_values(typed, column, year)
        assert count == len(values)
        assert estimate == pytest.approx(
            len(set(values)), rel=0.05, abs=2 if values else 0
        )


def test_approx_frequent_values(spark, data_dir, typed):
    result = collect_rows(profiles.approx_frequent_values(spark, data_dir))
    for column in (
        "owner",
        "owner_address",
        "sale_status",
        "property_class",
        "tax_status",
        "township",
    ):
        counts = Counter(get_non_null_values(typed, column))
        reported = {row["value"]: row for row in result if row["column_name"] == column}
        assert {
            value for value, count in counts.items() if count >= 0.005 * counts.total()
        } <= set(reported)
        for value, row in reported.items():
            assert (
                row["count"] == counts.total()
                and counts[value] >= 0.004 * counts.total()
            )
            assert abs(row["approx_freq"] - counts[value]) <= 0.001 * counts.total()


def test_sketch_error_bounds_hold_when_cardinality_exceeds_capacity(spark):
    name_expr = "case when id % 200 = 0 then 'just enough' when id % 256 = 1 then 'too rare' else string(id) end as name"
    df = spark.range(400_000, numPartitions=16).selectExpr(
        "id * 7919 % 400000 as number", name_expr
    )

    (frequent,) = sketches.find_frequent_values(df, ["name"], 0.005, 0.001).collect()
    assert (frequent.value, frequent.approx_freq) == (
        "just enough",
        pytest.approx(2000, abs=400),
    )
    quartiles = sketches.approx_quartiles(df, ["number"], 0.001).first()
    assert (quartiles.p25, quartiles.p50, quartiles.p75) == pytest.approx(
        (100_000, 200_000, 300_000), abs=400
    )
    distinct_counts_df = sketches.estimate_distinct(
        sketches.build_distinct_sketches(df, ["number"], [])
    )
    assert distinct_counts_df.first().approx_unique == pytest.approx(400_000, rel=0.05)


def test_random_sample_returns_up_to_seven_distinct_source_rows(spark, data_dir):
    rows_by_record_no = {
        row["record_no"]: row for row in read_rows(data_dir, "record_archive")
    }
    sample = collect_rows(profiles.random_sample(spark, data_dir))
    assert (
        len(sample)
        == len({row["record_no"] for row in sample})
        == min(7, len(rows_by_record_no))
    )
    assert all(row == rows_by_record_no[row["record_no"]] for row in sample)
