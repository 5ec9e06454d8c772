"""Extract detail tables from the latest capture of each page, including pages that fail record validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.cells import (
    cell_by_header,
    header_position,
    last_panel,
    explode_cells,
    row_count,
)
from platbook.functions.keys import parse_year, extract_url_year
from platbook.functions.numbers import parse_amount, total
from platbook.pages.captures import CAPTURE_ORDER, get_latest_per_url
from platbook.pages.fields import ASSESSMENTS, BILLING, OWNERS, read_fields
from platbook.pages.panels import with_panels
from platbook.schema import AMOUNT_TYPES

LEVIES = "Levies & Rates"


def _parse_panels(pages: DataFrame, titles: Sequence[str]) -> DataFrame:
    return with_panels(
        pages.select("url", *CAPTURE_ORDER, "html"), titles, thin_by="url"
    )


def get_current_fields(pages: DataFrame, titles: Sequence[str]) -> DataFrame:
    """Return the record fields that can be parsed from the given panels in the latest capture of each URL."""
    return get_latest_per_url(read_fields(_parse_panels(pages, titles), titles)).drop(
        *CAPTURE_ORDER
    )


def get_current_panel(pages: DataFrame, title: str) -> DataFrame:
    """Return the last ``panel`` with the given title in the latest capture of each URL, or null if there is none."""
    panels = _parse_panels(pages, [title]).select(
        "url", *CAPTURE_ORDER, last_panel("panels", title).alias("panel")
    )
    return get_latest_per_url(panels).select("url", "panel")


def extract_owners(pages: DataFrame) -> DataFrame:
    """Return all rows of each page's owner table. The parcel record includes only the first."""
    panel = F.col("panel")
    tables = get_current_panel(pages, OWNERS).select(
        "url",
        "panel.rows",
        header_position(panel, "Name").alias("name_at"),
        header_position(panel, "Address").alias("address_at"),
        row_count(panel).alias("owners_on_page"),
    )
    rows = tables.filter("name_at is not null").selectExpr(
        "*", "posexplode(rows) as (owner_pos, cells)"
    )
    owner_exprs = (
        "get(cells, name_at) as owner",
        "get(cells, address_at) as owner_address",
    )
    return rows.selectExpr("url", "owner_pos", *owner_exprs, "owners_on_page")


def extract_assessment_stages(pages: DataFrame) -> DataFrame:
    """Return each page's assessment stages, final stage first, with the change in total from the previous stage."""
    headers = {
        "homesite_val": "Homesite",
        "dwelling_val": "Dwelling",
        "total_val": "Total",
    }
    positions = [
        header_position(F.col("panel"), header).alias(f"{name}_at")
        for name, header in headers.items()
    ]
    row_pairs = F.expr("arrays_zip(panel.rows, slice(panel.rows, 2, size(panel.rows)))")
    stages = row_pairs.cast(
        "array<struct<cells: array<string>, earlier: array<string>>>"
    )
    tables = (
        get_current_panel(pages, ASSESSMENTS)
        .filter("panel is not null")
        .select("url", *positions, stages.alias("stages"))
    )
    rows = tables.select("*", F.posexplode("stages").alias("stage_pos", "row")).select(
        "url",
        "stage_pos",
        F.get("row.cells", 0).alias("stage"),
        *(
            parse_amount(F.get("row.cells", f"{name}_at")).alias(name)
            for name in headers
        ),
        parse_amount(F.get("row.earlier", "total_val_at")).alias("earlier_total"),
    )
    return rows.withColumn(
        "total_change", F.col("total_val") - F.col("earlier_total")
    ).drop("earlier_total")


def billing_ledger(pages: DataFrame) -> DataFrame:
    """Unpivot each page's billing table into one row per amount, with its row caption and instalment."""
    panels = get_current_panel(pages, BILLING)
    rows = panels.selectExpr(
        "url",
        "panel.header",
        "panel.bounds",
        "posexplode(panel.rows) as (row_no, cells)",
    )
    cells = explode_cells(rows.withColumn("caption", F.get("cells", 0))).filter(
        "col_no > 0"
    )
    instalment = F.col("header").alias("instalment")
    amount = parse_amount("cell_text").alias("amount")
    return cells.select("url", "row_no", "col_no", "caption", instalment, amount)


def summarize_levies(pages: DataFrame) -> DataFrame:
    """Aggregate the levy count, total amount and rate range by tax year and taxing body."""
    panel, row_no = F.col("panel"), F.col("row_no")
    levies = (
        get_current_panel(pages, LEVIES)
        .select("url", "panel", F.posexplode("panel.rows").alias("row_no", "cells"))
        .select(
            parse_year(extract_url_year("url")).alias("year"),
            cell_by_header(panel, "Body", row_no).alias("body"),
            parse_amount(
                cell_by_header(panel, "Rate", row_no), AMOUNT_TYPES["tax_rate"]
            ).alias("rate"),
            parse_amount(cell_by_header(panel, "Amount", row_no)).alias("amount"),
        )
    )
    return levies.groupBy("year", "body").agg(
        F.count("*").alias("levies"),
        total("amount").alias("amount"),
        F.min("rate").alias("lowest_rate"),
        F.max("rate").alias("highest_rate"),
    )
