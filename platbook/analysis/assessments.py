"""Year-over-year growth in assessed values, and outlier detection among comparable parcels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.analysis.dimensions import township
from platbook.functions.numbers import safe_divide
from platbook.operators.quantiles import count_values, numeric_summary
from platbook.operators.sizing import lookup_join
from platbook.records.history import previous_year_value
from platbook.sources.workspace import checkpoint


def compute_growth_index(records: DataFrame) -> DataFrame:
    """Compute a chained index per township from the median yearly value ratio of parcels whose class is unchanged."""
    group_cols = ["township", "year"]
    with_previous = records.withColumns(
        {
            "old_class": previous_year_value("property_class"),
            "old_value": previous_year_value("dept_rev_val"),
        }
    )
    comparable = with_previous.filter(
        "old_class = property_class and old_value > 0 and dept_rev_val > 0"
    )
    ratios = comparable.select(
        township(), "year", safe_divide("dept_rev_val", "old_value").alias("value")
    )
    summary = numeric_summary(count_values(ratios, group_cols), group_cols)
    medians = summary.selectExpr(*group_cols, "count as pairs", "p50 as median_ratio")
    cumulative_ratio = F.product("median_ratio").over(
        Window.partitionBy("township").orderBy("year")
    )
    return medians.withColumn("value_index", 100 * cumulative_ratio)


def find_outliers(records: DataFrame, min_peers: int, iqr_multiplier: int) -> DataFrame:
    """Find values more than ``iqr_multiplier`` IQRs outside the quartiles for their township, year and class."""
    peer_keys = ["township", "year", "property_class"]
    values = checkpoint(
        records.select("parcel_number", *peer_keys, "dept_rev_val").dropna()
    )
    quartiles = numeric_summary(
        count_values(values, peer_keys, "dept_rev_val"), peer_keys
    ).filter(F.col("count") >= min_peers)
    with_quartiles = lookup_join(
        values,
        quartiles.selectExpr(*peer_keys, "count as peers", "p25", "p75"),
        peer_keys,
        "inner",
    )
    value = F.col("dept_rev_val")
    threshold = F.expr(f"{iqr_multiplier:d} * (p75 - p25)")
    side = F.when(F.col("p25") - value > threshold, "low").when(
        value - F.col("p75") > threshold, "high"
    )
    outliers = with_quartiles.withColumn("side", side).filter("side is not null")
    return outliers.selectExpr(
        "parcel_number",
        "year",
        "dept_rev_val",
        "peers",
        "double(p25)",
        "double(p75)",
        "side",
    )
