"""Input table schemas, parcel record columns and missing-value markers."""

# Columns of a parcel record, in output order: its key, then the sixteen fields extracted from the page.
RECORD_KEY = ("parcel_number", "year")
PAGE_FIELDS = (
    "parcel_address",
    "owner",
    "owner_address",
    "sale_status",
    "property_class",
    "tax_status",
    "net_taxable",
    "tax_rate",
    "total_tax",
    "township",
    "acreage",
    "homesite_val",
    "dwelling_val",
    "dept_rev_val",
    "total_billed",
    "total_unpaid",
)
RECORD_COLUMNS = RECORD_KEY + PAGE_FIELDS
REJECT_COLUMNS = ("parcel", "year", "error")

# These fields are strings in raw records and exact decimals in typed records.
MONEY = "decimal(18,2)"
AMOUNT_TYPES = {
    "net_taxable": MONEY,
    "tax_rate": "decimal(12,6)",
    "total_tax": MONEY,
    "acreage": "decimal(14,4)",
    "homesite_val": MONEY,
    "dwelling_val": MONEY,
    "dept_rev_val": MONEY,
    "total_billed": MONEY,
    "total_unpaid": MONEY,
}
AMOUNT_COLUMNS = tuple(AMOUNT_TYPES)
TEXT_COLUMNS = tuple(
    name for name in RECORD_COLUMNS if name != "year" and name not in AMOUNT_TYPES
)

RAW_RECORD_SCHEMA = ", ".join(
    f"{name} {'int' if name == 'year' else 'string'}" for name in RECORD_COLUMNS
)
REJECT_SCHEMA = "parcel string, year string, error string"

TABLE_SCHEMAS = {
    "parcel_listing": (
        "line_no bigint, year string, account_number string, township_code string, "
        "owner_name string, site_address string"
    ),
    "listing_exports": "export_id bigint, exported_at timestamp, csv_text string",
    "parcel_pages": "capture_id bigint, url string, fetched_at timestamp, http_status int, html string",
    "record_archive": f"record_no bigint, {RAW_RECORD_SCHEMA}",
    "reject_archive": REJECT_SCHEMA,
    "townships": "township_code string, township_name string",
    "property_classes": "class_code string, class_name string, land_use string",
}

# Maps each listing column to its header in a CSV export.
LISTING_HEADINGS = {
    "year": "Year",
    "account_number": "Property Account Number",
    "township_code": "Township",
    "owner_name": "Name",
    "site_address": "Site Address",
}

# Null placeholders written by spreadsheets and DataFrame libraries. Matched case-sensitively against the whole value.
MISSING_MARKERS = (
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
