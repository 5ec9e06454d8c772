"""Parse listing exports (one ``csv_text`` value per file) and merge them into the listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.cells import position_of
from platbook.functions.csv_text import csv_fields, csv_records, csv_value, csv_values
from platbook.functions.keys import DEFAULT_SITE, normalize_parcel_id, parse_year
from platbook.functions.text import null_if_missing
from platbook.listing.worklist import with_key
from platbook.operators.columns import with_columns_once
from platbook.schema import LISTING_HEADINGS
from platbook.sources.csv_files import explode_csv_texts, split_csv_records

LISTING_VALUE_COLUMNS = ("township_code", "owner_name", "site_address")

# The site puts the header and a spacer line before the data.
LEADING_RECORDS = 2


def _file_columns(exports: DataFrame) -> list[str]:
    return [name for name in exports.columns if name != "csv_text"]


def read_positional(exports: DataFrame, skip: int) -> DataFrame:
    """Return the 1-based ``record_pos`` and raw ``fields`` of each record, skipping the first ``skip`` per file."""
    file_cols = _file_columns(exports)
    record_cols = F.posexplode_outer(csv_records("csv_text")).alias("row_no", "record")
    records = explode_csv_texts(exports, lambda df: df.select(*file_cols, record_cols))
    data_records = with_columns_once(
        records.filter(F.col("row_no") >= skip), {"fields": csv_fields("record")}
    )
    return data_records.selectExpr(*file_cols, "row_no + 1L as record_pos", "fields")


def extract_export_keys(
    exports: DataFrame, skip: int = LEADING_RECORDS, site: str = DEFAULT_SITE
) -> DataFrame:
    """Extract each record's key and page URL by field position: year first, account number second."""
    records = read_positional(exports, skip).filter(F.size("fields") >= 2)
    values = {
        "year": csv_value(F.get("fields", 0)),
        "account_number": csv_value(F.get("fields", 1)),
    }
    keyed = with_key(with_columns_once(records, values), site)
    return keyed.select(*_file_columns(exports), "record_pos", "parcel", "year", "url")


def parse_listing_rows(records: DataFrame) -> DataFrame:
    """Parse data records into listing rows using each file's header. ``field_count`` helps detect malformed records."""
    rows = with_columns_once(
        records.filter("row_no > 0"), {"values": csv_values(F.col("record"))}
    )
    values = (
        null_if_missing(F.get("values", position_of("header", heading))).alias(name)
        for name, heading in LISTING_HEADINGS.items()
    )
    return rows.select(
        *records.drop("header", "record").columns,
        *values,
        F.size("values").alias("field_count"),
    )


def parse_export_rows(exports: DataFrame) -> DataFrame:
    """Split all exports into records and parse them with ``parse_listing_rows``."""
    return parse_listing_rows(split_csv_records(exports))


def build_merge_candidates(listing: DataFrame, exports: DataFrame) -> DataFrame:
    """Union the listing and export rows, setting ``problem`` on rows that cannot be merged.

    ``exported_at``, ``export_id`` and ``row_no`` determine row precedence. The first two are null for the existing
    listing, so it sorts as the oldest source.
    """
    existing = listing.withColumnRenamed("line_no", "row_no")
    rows = existing.unionByName(
        parse_export_rows(exports), allowMissingColumns=True
    ).withColumnRenamed("year", "year_text")
    keyed = rows.withColumns(
        {
            "parcel": normalize_parcel_id("account_number"),
            "year": parse_year("year_text"),
        }
    )
    reject_reason = (
        F.when(F.col("field_count") < len(LISTING_HEADINGS), "short_record")
        .when(F.coalesce("parcel", F.lit("")) == "", "no_parcel")
        .when(F.isnull("year"), "bad_year")
    )
    return keyed.withColumns(
        {"problem": reject_reason, "in_listing": F.isnull("export_id")}
    )


def merge_listing(
    candidates: DataFrame, previous_merge: DataFrame | None = None
) -> DataFrame:
    """Return the latest valid row per parcel and year, including rows from ``previous_merge`` if provided.

    The result retains the ordering columns, so merging exports is idempotent and order-independent.
    """
    order_cols = ("exported_at", "export_id", "row_no")
    columns = ["parcel", "year", *order_cols, *LISTING_VALUE_COLUMNS, "in_listing"]
    rows = candidates.filter("problem is null").select(columns)
    if previous_merge is not None:
        rows = rows.unionByName(previous_merge.select(columns))
    latest = rows.groupBy("parcel", "year").agg(
        F.max(F.struct(*order_cols, *LISTING_VALUE_COLUMNS)).alias("winner"),
        F.bool_or("in_listing").alias("in_listing"),
    )
    action = "case when winner.export_id is null then 'kept' when in_listing then 'updated' else 'inserted' end"
    return latest.selectExpr(
        "parcel", "year", "winner.*", "in_listing", f"{action} as action"
    )


def upsert_listing(listing: DataFrame, exports: DataFrame) -> DataFrame:
    """Upsert the exports into the listing and return the result with the listing's columns."""
    merged = merge_listing(build_merge_candidates(listing, exports))
    return merged.selectExpr(
        "row_no as line_no",
        "string(year)",
        "parcel as account_number",
        *LISTING_VALUE_COLUMNS,
    )
