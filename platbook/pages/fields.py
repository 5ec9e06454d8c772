"""Define the page location of each parcel record field. These definitions drive both extraction and validation."""

from collections.abc import Callable, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.functions.cells import (
    cell_at,
    column_count,
    header_position,
    last_panel,
    row_count,
)
from platbook.functions.text import (
    after_dollar,
    after_label,
    class_code,
    drop_commas,
    strip_dollar,
)
from platbook.operators.columns import with_columns_once
from platbook.schema import PAGE_FIELDS

PROPERTY = "Property Information"
ASSESSMENTS = "Assessments"
BILLING = "Billing"
OWNERS = "Parcel Owner Information"


class Field(NamedTuple):
    """A field's cell location and parser. ``column`` is a header name, or an index if the table has no header."""

    name: str
    panel: str
    column: int | str
    row: int
    read: Callable[[Column], Column] | None = None
    required: bool = (
        False  # Whether to reject the page if the cell exists but yields no value.
    )


def _labelled_field(
    name: str, column: int, row: int, label: str, parser=after_label
) -> Field:
    return Field(
        name, PROPERTY, column, row, partial(parser, label=label), required=True
    )


# Listed in validation order: the first field that fails determines the page's reject reason.
FIELDS = (
    _labelled_field("parcel_address", 1, 0, "Site Address"),
    _labelled_field("sale_status", 0, 2, "Sale Status"),
    _labelled_field("property_class", 0, 3, "Property Class", class_code),
    _labelled_field("tax_status", 2, 3, "Tax Status"),
    _labelled_field("net_taxable", 0, 4, "Net Taxable Value"),
    _labelled_field("tax_rate", 1, 4, "Tax Rate"),
    Field("total_tax", PROPERTY, 2, 4, after_dollar, required=True),
    _labelled_field("township", 0, 5, "Township"),
    _labelled_field("acreage", 1, 5, "Acres"),
    Field("homesite_val", ASSESSMENTS, "Homesite", 0, drop_commas),
    Field("dwelling_val", ASSESSMENTS, "Dwelling", 0, drop_commas),
    Field("dept_rev_val", ASSESSMENTS, "Total", 0, drop_commas),
    Field("total_billed", BILLING, "Totals", 4, strip_dollar, required=True),
    Field("total_unpaid", BILLING, "Totals", 6, strip_dollar, required=True),
    Field("owner", OWNERS, "Name", 0),
    Field("owner_address", OWNERS, "Address", 0),
)
RECORD_PANELS = (PROPERTY, ASSESSMENTS, BILLING, OWNERS)


def read_fields(
    parsed_pages: DataFrame, titles: Sequence[str] = RECORD_PANELS
) -> DataFrame:
    """Replace ``panels`` with the given panels' fields. Each is parsed independently and is null on failure."""
    passthrough_cols = [name for name in parsed_pages.columns if name != "panels"]
    return with_fields(parsed_pages, titles).select(
        *passthrough_cols, *(field.name for field in FIELDS if field.panel in titles)
    )


def read_record(parsed_pages: DataFrame) -> DataFrame:
    """Replace ``panels`` with the sixteen fields and ``error``, accepting or rejecting each page as a whole.

    ``error`` is null for an accepted page. Otherwise it is ``page_missing``, or ``<cause>:<field>`` for the first
    field that fails validation. Rejected pages retain any field values that could be parsed.
    """
    passthrough_cols = [name for name in parsed_pages.columns if name != "panels"]
    records = with_columns_once(with_fields(parsed_pages), {"error": first_error()})
    return records.select(*passthrough_cols, *PAGE_FIELDS, "error")


def with_fields(
    parsed_pages: DataFrame, titles: Sequence[str] = RECORD_PANELS
) -> DataFrame:
    """Add each title's last panel, in a column named after it, and its fields. The expressions below need both."""
    fields = [field for field in FIELDS if field.panel in titles]
    return (
        parsed_pages.withColumns({title: _panel(title) for title in titles})
        .withColumns({f"{field.name}_column": _find_column(field) for field in fields})
        .withColumns({field.name: _field_value(field) for field in fields})
    )


@cache
def _panel(title: str) -> Column:
    return last_panel("panels", title)


@cache
def _find_column(field: Field) -> Column:
    panel = F.col(field.panel)
    if isinstance(field.column, str):
        return header_position(panel, field.column)
    return F.when(
        panel["header"].isNull() & (column_count(panel) > field.column), field.column
    )


def field_column(field: Field) -> Column:
    """Return the field's column index, or null if the table has no such column."""
    return F.col(f"{field.name}_column")


@cache
def field_cell(field: Field) -> Column:
    """Return the full text of the field's cell."""
    return cell_at(F.col(field.panel), field_column(field), field.row)


@cache
def _field_value(field: Field) -> Column:
    return field.read(field_cell(field)) if field.read else field_cell(field)


@cache
def field_error(field: Field) -> Column:
    """Return the field's validation error, if any. Only fields with a null value need to be checked."""
    panel = F.col(field.panel)
    cause = (
        F.when(panel.isNull(), f"panel_missing:{field.name}")
        .when(field_column(field).isNull(), f"column_missing:{field.name}")
        .when(row_count(panel) <= field.row, f"row_missing:{field.name}")
    )
    if field.required:
        cause = cause.when(field_cell(field).isNull(), f"cell_null:{field.name}")
        cause = cause.otherwise(f"label_missing:{field.name}")
    return F.when(F.isnull(field.name), cause)


@cache
def first_error() -> Column:
    """Return the page's first validation error, or null if the page is accepted."""
    return F.coalesce(
        F.when(F.isnull("panels"), "page_missing"), *map(field_error, FIELDS)
    )
