"""Data quality checks for silent extraction errors that do not produce rejects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.cells import position_of
from platbook.functions.text import clean_text
from platbook.operators.ordering import with_previous
from platbook.operators.profiling import most_frequent
from platbook.pages.captures import CAPTURE_ORDER
from platbook.pages.details import get_current_panel
from platbook.pages.fields import BILLING, FIELDS
from platbook.pages.outcomes import extract_capture_outcomes
from platbook.schema import PAGE_FIELDS
from platbook.sources.workspace import checkpoint


def find_field_changes(pages: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive accepted captures of a URL."""
    outcomes = extract_capture_outcomes(
        pages.select("url", *CAPTURE_ORDER, "html"), thin_by="capture_id"
    )
    accepted = outcomes.filter("error is null")
    versions = accepted.select(
        "url", *CAPTURE_ORDER, F.array(*PAGE_FIELDS).alias("values")
    ).distinct()
    # A polled page can account for a large share of all captures, too much skew for a window partitioned by URL.
    changed = with_previous(versions, ["url"], CAPTURE_ORDER, "previous").filter(
        "previous.values != values"
    )
    fields = changed.select(
        "*", F.posexplode("values").alias("at", "new_value")
    ).select(
        "url",
        "capture_id",
        F.get(F.lit(list(PAGE_FIELDS)), "at").alias("field"),
        F.col("previous.capture_id").alias("previous_capture_id"),
        "fetched_at",
        F.get("previous.values", "at").alias("old_value"),
        "new_value",
    )
    return fields.filter("old_value is distinct from new_value")


def find_shifted_billing_rows(pages: DataFrame) -> DataFrame:
    """Find billing rows extracted by position whose caption differs from the most frequent one at that position."""
    positions = F.lit([field.row for field in FIELDS if field.panel == BILLING])
    captions = F.transform("panel.rows", lambda cells: F.get(cells, 0))
    tables = checkpoint(
        get_current_panel(pages, BILLING).select("url", captions.alias("captions"))
    )
    billing_rows = tables.withColumn("row_no", F.explode(positions)).filter(
        "row_no < size(captions)"
    )
    billing_rows = billing_rows.withColumn("caption", F.get("captions", "row_no"))
    counts = (
        billing_rows.filter("caption is not null").groupBy("row_no", "caption").count()
    )
    # One row per extracted position, so it is safe to broadcast.
    expected_captions = F.broadcast(
        counts.groupBy("row_no").agg(
            most_frequent("caption", "count").alias("usual_caption")
        )
    )
    found_at_row = position_of("captions", F.col("usual_caption")).alias("found_at_row")
    mismatches = billing_rows.join(expected_captions, "row_no").filter(
        "caption is distinct from usual_caption"
    )
    return mismatches.select("url", "row_no", "caption", "usual_caption", found_at_row)


def find_listing_mismatches(outcomes: DataFrame, townships: DataFrame) -> DataFrame:
    """Find fields that differ from the listing row, ignoring case and spacing. ``outcomes`` must include that row."""
    listing_columns = {
        "owner": "owner_name",
        "parcel_address": "site_address",
        "township": "township_name",
    }
    accepted = outcomes.filter("error is null").join(townships, "township_code", "left")
    stack_args = ", ".join(
        f"'{field}', {listing_col}, {field}"
        for field, listing_col in listing_columns.items()
    )
    value_pairs = accepted.selectExpr(
        "line_no",
        f"stack({len(listing_columns)}, {stack_args}) as (field, listed_value, page_value)",
    )
    normalized = {
        name: F.upper(clean_text(name)) for name in ("listed_value", "page_value")
    }
    return (
        value_pairs.filter("listed_value != page_value")
        .withColumns(normalized)
        .filter("listed_value != page_value")
    )
