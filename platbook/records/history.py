"""Helpers for querying a parcel's current records across years.

Windows partitioned by parcel are safe even for heavily duplicated keys, since current records have one row per year.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platbook.operators.ordering import get_latest_per_key


def parcel_history_window() -> WindowSpec:
    """Return a window partitioned by parcel and ordered by year."""
    return Window.partitionBy("parcel_number").orderBy("year")


def previous_year_value(
    column: Column | str, window: WindowSpec | None = None
) -> Column:
    """Return the previous year's value within the parcel or given window, or null if that year is missing."""
    window = window or parcel_history_window()
    return F.when(
        F.lag("year").over(window) + 1 == F.col("year"), F.lag(column).over(window)
    )


def next_year_value(column: Column | str) -> Column:
    """Return the next year's value for the same parcel, or null if that year is missing."""
    return F.when(
        F.lead("year").over(parcel_history_window()) - 1 == F.col("year"),
        F.lead(column).over(parcel_history_window()),
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the record for each parcel's latest year."""
    return get_latest_per_key(records, ["parcel_number"], ["year"])
