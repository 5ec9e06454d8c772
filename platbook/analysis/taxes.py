"""Tax billing, delinquency and tax sale outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.analysis.dimensions import (
    is_delinquent,
    is_forfeited,
    township,
    with_land_use,
)
from platbook.functions.numbers import safe_divide, total
from platbook.records.history import parcel_history_window, next_year_value


def build_tax_rollup(records: DataFrame) -> DataFrame:
    """Compute counts and exact sums at four grains: township and year, township, year, and grand total."""
    count_cols = ("records", "exempt", "delinquent")
    amount_cols = ("net_taxable", "total_billed", "total_unpaid")
    pre_aggregated = records.groupBy(township(), "year").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("tax_status") == "EXEMPT").alias("exempt"),
        F.count_if(is_delinquent()).alias("delinquent"),
        *(total(name).alias(name) for name in amount_cols),
    )
    # A cube replicates every input row once per grain, so run it on the pre-aggregated rows instead of the records.
    cubed = pre_aggregated.cube("township", "year").agg(
        F.expr(
            "elt(int(grouping_id()) + 1, 'township_year', 'township', 'year', 'total') as grain"
        ),
        *(F.sum(name).alias(name) for name in count_cols),
        *(F.sum(name).cast("decimal(28,2)").alias(name) for name in amount_cols),
    )
    unpaid_share = safe_divide("total_unpaid", "total_billed").alias("unpaid_share")
    return cubed.select(
        "grain", "township", "year", *count_cols, *amount_cols, unpaid_share
    )


def find_delinquency_streaks(records: DataFrame) -> DataFrame:
    """Find each parcel's runs of consecutive delinquent years, and whether each run is known to have ended."""
    delinquent = records.withColumn(
        "next_is_known", next_year_value("total_unpaid").isNotNull()
    ).filter(is_delinquent())
    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    streaks = delinquent.withColumn(
        "streak",
        F.col("year").cast("bigint") - F.row_number().over(parcel_history_window()),
    )
    summaries = streaks.groupBy("parcel_number", "streak").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("*").cast("int").alias("years"),
        F.sum("total_unpaid").alias("unpaid"),
        F.bool_or(is_forfeited()).alias("forfeited"),
        F.when(F.max_by("next_is_known", "year"), "cleared")
        .otherwise("unknown")
        .alias("ending"),
    )
    return summaries.drop("streak")


def build_delinquency_cohorts(records: DataFrame, classes: DataFrame) -> DataFrame:
    """Group parcels into cohorts by first delinquent year and track each cohort's status from that year on."""
    cohort_year = F.min(F.when(is_delinquent(), F.col("year"))).over(
        parcel_history_window()
    )
    cohort_records = (
        with_land_use(records, classes)
        .withColumn("cohort_year", cohort_year)
        .filter("cohort_year is not null")
    )
    status_counts = (
        cohort_records.withColumn(
            "was_forfeited", F.max(is_forfeited()).over(parcel_history_window())
        )
        .groupBy("cohort_year", F.expr("year - cohort_year as years_after"))
        .agg(
            F.count("*").alias("observed"),
            F.count_if(is_delinquent()).alias("delinquent"),
            F.count_if(F.col("land_use") == "vacant").alias("vacant"),
            F.count_if("was_forfeited").alias("ever_forfeited"),
        )
    )
    # Every parcel is observed in its cohort year, so the maximum observed count is the cohort size.
    cohort_size = (
        F.max("observed").over(Window.partitionBy("cohort_year")).alias("cohort_size")
    )
    return status_counts.select(
        "cohort_year", "years_after", cohort_size, *status_counts.columns[2:]
    )


def get_sale_outcomes(records: DataFrame) -> DataFrame:
    """Return one row per tax sale with its outcome: ``redeemed``, ``forfeited``, or still ``open``.

    A sale runs from a record marked sold to the next record marked redeemed or forfeited. ``owner_changed``
    compares the owners in those two records, and is null if the sale is open or either owner is unknown.
    """
    events = records.filter(F.col("sale_status").isin("SOLD", "REDEEMED", "FORFEITED"))
    is_sold = F.col("sale_status") == "SOLD"
    sale_id = F.count_if(~is_sold).over(
        parcel_history_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    sales = (
        events.withColumn("sale", sale_id)
        .groupBy("parcel_number", "sale")
        .agg(
            F.min(F.when(is_sold, F.struct("year", "owner", "total_unpaid"))).alias(
                "start"
            ),
            F.max(F.when(~is_sold, F.struct("year", "owner", "sale_status"))).alias(
                "end"
            ),
        )
    )
    return sales.filter("start is not null").selectExpr(
        "parcel_number",
        "start.year as sold_year",
        "start.total_unpaid as unpaid_when_sold",
        "coalesce(lower(end.sale_status), 'open') as outcome",
        "end.year - start.year as years_to_outcome",
        "end.owner != start.owner as owner_changed",
    )
