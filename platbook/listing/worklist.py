"""Build the worklist of parcel-year keys to process from the listing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.keys import (
    DEFAULT_SITE,
    normalize_parcel_id,
    parcel_url,
    parse_year,
)
from platbook.records.rejects import (
    REJECT_KEY,
    count_failures_per_key,
    get_distinct_record_keys,
)

# Codes of the townships under study, as used in the site's search form.
DEFAULT_TOWNSHIPS = ("01", "02", "06", "11")


def filter_townships(listing: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Keep rows whose township code exactly matches one of ``codes``."""
    return listing.filter(F.col("township_code").isin(list(codes)))


def filter_years(listing: DataFrame, years: Sequence[int] | None) -> DataFrame:
    """Keep rows for the given tax years. If none are given, keep all rows, including those with invalid years."""
    return listing.filter(parse_year("year").isin(list(years))) if years else listing


def normalize_listing(listing: DataFrame) -> DataFrame:
    """Normalize each account number to its parcel ID."""
    return listing.withColumn("account_number", normalize_parcel_id("account_number"))


def with_key(df: DataFrame, site: str) -> DataFrame:
    """Add ``parcel`` and ``url`` to listing rows. Nulls are treated as empty strings so every row gets a result."""
    parcel = normalize_parcel_id(F.coalesce("account_number", F.lit("")))
    year = F.coalesce("year", F.lit(""))
    return df.withColumns({"parcel": parcel, "year": year}).withColumn(
        "url", parcel_url("parcel", "year", site)
    )


def build_worklist(listing: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Return the key and page URL of each listing row. Duplicate keys are preserved."""
    return with_key(listing, site).select(
        "line_no", "township_code", "parcel", "year", "url"
    )


def build_township_worklist(
    listing: DataFrame, townships: Sequence[str], site: str = DEFAULT_SITE
) -> DataFrame:
    """Build the worklist for the given townships across all years."""
    return build_worklist(filter_townships(listing, townships), site)


def filter_valid_keys(worklist: DataFrame) -> DataFrame:
    """Keep rows with a non-empty parcel ID and a valid year."""
    return worklist.filter((F.col("parcel") != "") & parse_year("year").isNotNull())


def count_keys(worklist: DataFrame) -> DataFrame:
    """Count rows, distinct and duplicate keys, parcels and invalid rows per township and overall (``ALL``)."""
    exploded = worklist.selectExpr(
        "explode(array(township_code, 'ALL')) as township_code", "parcel", "year"
    )
    key_counts = exploded.groupBy("township_code", "parcel", "year").agg(
        F.count("*").alias("n")
    )
    zero_count_row = worklist.sparkSession.range(1, numPartitions=1).selectExpr(
        "'ALL'", "''", "''", "0L"
    )
    return (
        key_counts.union(zero_count_row)
        .groupBy("township_code")
        .agg(
            F.expr("sum(n) as n_keys"),
            F.expr("count_if(n > 0) as distinct_keys"),
            F.expr("count_if(n > 1) as repeated_keys"),
            F.expr("count(distinct nullif(parcel, '')) as parcels"),
            F.expr("sum(if(parcel = '', n, 0)) as empty_parcels"),
            F.sum(F.when(parse_year("year").isNull(), F.col("n")).otherwise(0)).alias(
                "bad_years"
            ),
        )
    )


def get_pending_keys(
    worklist: DataFrame, records: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Return the distinct valid keys that have no record yet, with their occurrence and failure counts."""
    distinct_keys = (
        filter_valid_keys(worklist)
        .groupBy("parcel", parse_year("year").alias("year"))
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.min_by("url", "line_no").alias("url"),
            F.count("*").alias("times_listed"),
        )
    )
    pending = distinct_keys.join(
        get_distinct_record_keys(records), REJECT_KEY, "left_anti"
    )
    return pending.join(count_failures_per_key(rejects), REJECT_KEY, "left").fillna(
        0, "earlier_failures"
    )
