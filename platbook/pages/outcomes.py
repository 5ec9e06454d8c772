"""Compute the processing outcome for each key: an accepted record, or a reject with its first error.

An outcome DataFrame has the key as strings (``parcel`` and ``year``), the sixteen page fields and ``error``. For an
accepted record ``error`` is null; for a reject all sixteen fields are null.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.functions.keys import parse_year, extract_url_parcel, extract_url_year
from platbook.functions.numbers import safe_divide
from platbook.operators.profiling import most_frequent
from platbook.operators.sizing import salted_join
from platbook.pages.captures import CAPTURE_ORDER, get_latest_per_url, prefilter_by_url
from platbook.pages.fields import RECORD_PANELS, read_record
from platbook.pages.panels import get_markup_column, with_panels
from platbook.schema import PAGE_FIELDS, REJECT_COLUMNS


def extract_worklist_outcomes(worklist: DataFrame, pages: DataFrame) -> DataFrame:
    """Return exactly one outcome per worklist row, from the latest capture of its URL and never an older one.

    Pages are parsed before deduplicating by URL, so that the extracted fields are shuffled instead of the HTML.
    The join reuses that shuffle, and no intermediate results are persisted.
    """
    candidate_pages = prefilter_by_url(pages, worklist).select(
        "url", *CAPTURE_ORDER, get_markup_column(pages)
    )
    latest_records = get_latest_per_url(
        read_record(with_panels(candidate_pages, RECORD_PANELS, thin_by="url"))
    )
    joined = salted_join(
        worklist,
        latest_records.selectExpr("url", *PAGE_FIELDS, "error", "true as found"),
        ["url"],
        "left",
    )
    return _with_validation_error(
        joined.withColumn("error", F.expr("if(found, error, 'page_missing')")).drop(
            "found"
        )
    )


def extract_capture_outcomes(
    pages: DataFrame, *, thin_by: str | None = None
) -> DataFrame:
    """Return each capture's outcome, with the key parsed from its URL. Needs no shuffle and supports streaming."""
    records = read_record(with_panels(pages, RECORD_PANELS, thin_by=thin_by))
    return _with_validation_error(
        records.withColumns(
            {"parcel": extract_url_parcel("url"), "year": extract_url_year("url")}
        )
    )


def _with_validation_error(keyed_records: DataFrame) -> DataFrame:
    error = F.when(parse_year("year").isNull(), "bad_year").otherwise(F.col("error"))
    return keyed_records.withColumn("error", error).withColumns(_fields_if_accepted())


@cache
def _fields_if_accepted() -> dict[str, Column]:
    return {name: F.expr(f"if(error is null, {name}, null)") for name in PAGE_FIELDS}


def get_record_columns() -> list[Column | str]:
    """Return the 18 raw record columns to select from an outcome DataFrame."""
    return [
        F.col("parcel").alias("parcel_number"),
        parse_year("year").alias("year"),
        *PAGE_FIELDS,
    ]


def select_records(outcomes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the accepted outcomes as raw records, with any passthrough columns first."""
    return outcomes.filter("error is null").select(
        *passthrough_cols, *get_record_columns()
    )


def select_rejects(outcomes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the failed outcomes as rejects, with any passthrough columns first."""
    return outcomes.filter("error is not null").select(
        *passthrough_cols, *REJECT_COLUMNS
    )


def count_outcomes(outcomes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count processed, accepted and rejected keys per group, with the reject rate and the most frequent error."""
    error_counts = outcomes.groupBy(*group_cols, "error").agg(F.count("*").alias("n"))
    rejected_count = F.expr("sum(if(error is null, 0, n))")
    return error_counts.groupBy(*group_cols).agg(
        F.sum("n").alias("processed"),
        (F.sum("n") - rejected_count).alias("accepted"),
        rejected_count.alias("rejected"),
        safe_divide(rejected_count, F.sum("n")).alias("reject_rate"),
        most_frequent("error", "n").alias("top_error"),
    )
