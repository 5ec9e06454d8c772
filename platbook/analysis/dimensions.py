"""Dimensions and aggregates shared across the analyses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.functions.numbers import safe_divide, total

UNKNOWN_TOWNSHIP = "UNKNOWN"
UNKNOWN_USE = "unknown"


def township() -> Column:
    """Return the township column with nulls replaced by ``UNKNOWN_TOWNSHIP``."""
    return F.coalesce("township", F.lit(UNKNOWN_TOWNSHIP)).alias("township")


def is_delinquent() -> Column:
    """Return whether a record has unpaid tax, or null if unknown."""
    return F.col("total_unpaid") > 0


def is_forfeited() -> Column:
    """Return whether a record marks the parcel as forfeited at the tax sale."""
    return F.col("sale_status").eqNullSafe("FORFEITED")


def with_land_use(records: DataFrame, classes: DataFrame) -> DataFrame:
    """Add the ``land_use`` for each record's property class, or null if the class is not in the lookup table."""
    return records.join(
        classes.selectExpr("class_code as property_class", "land_use"),
        "property_class",
        "left",
    )


def parcel_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``parcels`` count, total ``acres`` and total ``assessed_value``."""
    return [
        F.count("*").alias("parcels"),
        total("acreage").alias("acres"),
        total("dept_rev_val").alias("assessed_value"),
    ]


def share_within(amount_col: str, *group_cols: str) -> Column:
    """Return each row's share of its group total. Intended for aggregated data with few rows per group."""
    return safe_divide(
        amount_col, F.sum(amount_col).over(Window.partitionBy(*group_cols))
    )
