"""Analysis of rejects from previous runs. Both sides of each join are aggregated or deduplicated first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.keys import parse_year
from platbook.operators.sizing import lookup_join
from platbook.sources.workspace import checkpoint

REJECT_KEY = ["parcel", "year"]


def get_distinct_record_keys(records: DataFrame) -> DataFrame:
    """Return the distinct keys of the raw records. Parcel numbers are not normalized."""
    return (
        records.selectExpr("parcel_number as parcel", "year")
        .filter("parcel is not null")
        .distinct()
    )


def count_failures_per_key(rejects: DataFrame) -> DataFrame:
    """Count rejects per key as ``earlier_failures``, dropping keys with a null parcel or an invalid year."""
    counts = rejects.groupBy("parcel", parse_year("year").alias("year")).agg(
        F.count("*").alias("earlier_failures")
    )
    return counts.dropna(subset=REJECT_KEY)


def find_unresolved_keys(rejects: DataFrame, records: DataFrame) -> DataFrame:
    """Return the rejected keys that have no matching record."""
    return count_failures_per_key(rejects).join(
        get_distinct_record_keys(records), REJECT_KEY, "left_anti"
    )


def summarize_reject_causes(rejects: DataFrame, records: DataFrame) -> DataFrame:
    """Summarize rejects by error message: attempt count and share, distinct keys, and keys that now have a record."""
    year = F.when(F.isnotnull("parcel"), parse_year("year"))
    grouped_rejects = rejects.groupBy(
        F.coalesce("error", F.lit("")).alias("error"), "parcel", year.alias("year")
    )
    attempt_counts = checkpoint(grouped_rejects.agg(F.count("*").alias("n")))
    recovered_keys = get_distinct_record_keys(records).join(
        attempt_counts.select(REJECT_KEY).distinct(), REJECT_KEY, "left_semi"
    )
    total_attempts = attempt_counts.agg(F.sum("n")).scalar()
    by_error = (
        lookup_join(
            attempt_counts,
            recovered_keys.withColumn("recovered", F.lit(True)),
            REJECT_KEY,
        )
        .groupBy("error")
        .agg(
            F.sum("n").alias("attempts"),
            F.count("year").alias("n_keys"),
            F.count("recovered").alias("recovered_keys"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    share = (F.col("attempts") / total_attempts).alias("share")
    return by_error.select("error", "attempts", share, *by_error.columns[2:])
