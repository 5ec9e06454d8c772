"""Jobs that compute exact or approximate column profiles of the listing, records and rejects."""

from pyspark.sql import DataFrame, SparkSession

from platbook.functions.keys import normalize_parcel_id
from platbook.operators import profiling, sampling, sketches
from platbook.records import cleaning
from platbook.reporting import log_table
from platbook.schema import AMOUNT_COLUMNS, TEXT_COLUMNS
from platbook.sources.outputs import publish
from platbook.sources.tables import Tables
from platbook.sources.workspace import resolve_output_dir

PREVIEW_ROWS = 5


def profile_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute column statistics for the listing and log its first rows, for inspection before a run."""
    listing = Tables(spark, data_dir).listing()
    preview = sampling.head_rows(listing, ["line_no"], PREVIEW_ROWS)
    parcel = normalize_parcel_id("account_number")
    log_table(
        "The first rows of the listing, with their normalized account numbers",
        preview.withColumn("parcel", parcel),
    )
    return profiling.describe_table(listing.drop("line_no"))


def profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw record column by its inferred type, and log the types and a random sample."""
    value_counts = profiling.count_text_values(
        {"records": Tables(spark, data_dir).records().drop("record_no")}
    )
    log_table("Inferred types", profiling.infer_types(value_counts).drop("dataset"))
    log_table("Records drawn at random", random_sample(spark, data_dir))
    return profiling.describe(value_counts).drop("dataset")


def profile_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rejects: row count, affected parcels and years, and the most frequent error."""
    return profiling.describe_table(Tables(spark, data_dir).rejects())


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each raw record column from all its values, and count the non-numeric values."""
    value_counts = profiling.count_text_values(
        {"records": Tables(spark, data_dir).records().drop("record_no")}
    )
    return profiling.infer_types(value_counts).drop("dataset")


def random_sample(
    spark: SparkSession, data_dir: str, *, rows: int = 7, seed: int = 42
) -> DataFrame:
    """Sample raw records for manual review. The sample is deterministic for a given seed."""
    return sampling.random_sample(
        Tables(spark, data_dir).archive(), ["record_no"], rows, seed
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distribution of each amount, rate and acreage column in the current records, per tax year."""
    return profiling.profile_numeric(
        cleaning.current(Tables(spark, data_dir).records()), AMOUNT_COLUMNS, ["year"]
    )


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each text column in the current records, per tax year."""
    records = cleaning.current(Tables(spark, data_dir).records())
    return profiling.profile_categorical(
        records, TEXT_COLUMNS, ["year"], identifier="parcel_number"
    )


def approx_quartiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles of every numeric record column in one pass, without shuffling any values."""
    return sketches.approx_quartiles(
        cleaning.cast_records(Tables(spark, data_dir).records()),
        AMOUNT_COLUMNS,
        rank_error,
    )


def approx_distinct_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: tuple[str, ...] = (
        "parcel_number",
        "parcel_address",
        "owner",
        "owner_address",
    ),
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct counts of the given columns per tax year and overall. Overall rows have a null year.

    The yearly sketches are published as ``distinct_sketches`` so that any set of years can be merged later.
    """
    yearly_sketches = sketches.build_distinct_sketches(
        cleaning.cast_records(Tables(spark, data_dir).records()), columns, ["year"]
    )
    published = publish(
        yearly_sketches, f"{resolve_output_dir(spark, output_dir)}/distinct_sketches"
    )
    overall_counts = profiling.build_column_names_df(spark, columns).join(
        sketches.estimate_distinct(published), profiling.NAME_COLUMN, "left"
    )
    return sketches.estimate_distinct(published, ["year"]).unionByName(
        overall_counts.fillna(0), allowMissingColumns=True
    )


def approx_frequent_values(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: tuple[str, ...] = (
        "owner",
        "owner_address",
        "sale_status",
        "property_class",
        "tax_status",
        "township",
    ),
    share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find the values that make up at least ``share`` of each given column, and estimate their frequencies."""
    return sketches.find_frequent_values(
        cleaning.cast_records(Tables(spark, data_dir).records()), columns, share, error
    )
