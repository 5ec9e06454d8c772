"""Jobs that export, cast, deduplicate and validate the collected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.records import cleaning, quality, rejects
from platbook.schema import RAW_RECORD_SCHEMA, RECORD_COLUMNS
from platbook.sources.outputs import CsvOutput, Output, publish
from platbook.sources.tables import Tables
from platbook.sources.workspace import resolve_output_dir


def append_records_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append the archive to the ``records`` CSV output in two batches, oldest first, and return the full output."""
    archive = Tables(spark, data_dir).archive()
    output = CsvOutput(
        spark, f"{resolve_output_dir(spark, output_dir)}/records", RAW_RECORD_SCHEMA
    )
    min_record_no, max_record_no = (
        archive.agg(F.min("record_no"), F.max("record_no")).fillna(0).first()
    )
    is_first_batch = F.col("record_no") <= (min_record_no + max_record_no) // 2
    for batch_filter in (is_first_batch, ~is_first_batch):
        output.write(archive.filter(batch_filter).select(*RECORD_COLUMNS))
    return output.read_all()


def typed_records(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish ``typed_records``: all raw records with cleaned text, decimal amounts and nulls for missing values."""
    typed = cleaning.cast_records(Tables(spark, data_dir).records())
    return publish(typed, f"{resolve_output_dir(spark, output_dir)}/typed_records")


def current_records(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish ``current_records``: the latest record per parcel and year, typed and with uppercase names."""
    current = cleaning.current(
        Tables(spark, data_dir).records(), F.count("*").alias("versions")
    )
    return publish(current, f"{resolve_output_dir(spark, output_dir)}/current_records")


def validate_records(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate the keys, codes and arithmetic of every record, and return one row per rule violation.

    Publishes ``validated_records`` in two partitions, ``verdict=passed`` and ``verdict=quarantined``. Both are written
    together, so every record appears exactly once across them.
    """
    tables = Tables(spark, data_dir)
    validated = quality.with_rule_violations(
        cleaning.cast_records(tables.records()),
        tables.townships(),
        tables.property_classes(),
    )
    output = Output(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/validated_records",
        partition_by=["verdict"],
    )
    published = output.write(
        validated.withColumn(
            "verdict", F.expr("if(size(rules) = 0, 'passed', 'quarantined')")
        )
    )
    return published.filter("verdict = 'quarantined'").select(
        "record_no", F.explode("rules").alias("rule")
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values per tax year and page field."""
    return quality.compute_completeness(Tables(spark, data_dir).records())


def record_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys duplicated by reruns, and list any fields that differ between their versions."""
    return quality.find_key_conflicts(Tables(spark, data_dir).records())


def parcel_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing years within each parcel's history, and count the rejects logged for them."""
    tables = Tables(spark, data_dir)
    return quality.find_year_gaps(cleaning.current(tables.records()), tables.rejects())


def reject_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures from previous runs by error message, including the number of recovered keys."""
    tables = Tables(spark, data_dir)
    return rejects.summarize_reject_causes(tables.rejects(), tables.archive())
