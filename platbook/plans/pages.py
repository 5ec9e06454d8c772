"""Jobs that compact the page store, extract its HTML tables, and monitor the site for changes."""

from pyspark.sql import DataFrame, SparkSession

from platbook.functions.keys import DEFAULT_SITE
from platbook.listing.worklist import build_worklist
from platbook.pages import audits, captures, details, panels, recovery
from platbook.pages.fields import ASSESSMENTS, BILLING, OWNERS, PROPERTY
from platbook.sources.outputs import publish
from platbook.sources.tables import Tables
from platbook.sources.workspace import resolve_output_dir


def latest_captures(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compact the page store into ``latest_captures``, one row per URL. The HTML is written but not returned."""
    compacted = captures.compact_captures(Tables(spark, data_dir).captures())
    return publish(
        compacted, f"{resolve_output_dir(spark, output_dir)}/latest_captures"
    ).drop("html")


def crawl_coverage(
    spark: SparkSession, data_dir: str, *, site: str = DEFAULT_SITE
) -> DataFrame:
    """Reconcile the full listing with the page store to report fetched, failed, skipped and unlisted URLs."""
    tables = Tables(spark, data_dir)
    return captures.compute_coverage(
        build_worklist(tables.listing(), site), tables.captures()
    )


def extract_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titled tables of every capture with their dimensions, flagging the one used for each title."""
    return panels.list_panels(Tables(spark, data_dir).pages())


def extract_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cell in the titled tables of every capture, with its position, header and cleaned text."""
    return panels.list_cells(Tables(spark, data_dir).pages())


def page_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count table layouts across all captures, with first-seen and last-seen times to show when the site changed."""
    return panels.summarize_layouts(Tables(spark, data_dir).pages())


def property_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine labelled property fields from every current page, each on a best-effort basis."""
    return details.get_current_fields(Tables(spark, data_dir).pages(), [PROPERTY])


def assessment_billing_owner_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seven fields identified by column header from every current page, each on a best-effort basis."""
    return details.get_current_fields(
        Tables(spark, data_dir).pages(), [ASSESSMENTS, BILLING, OWNERS]
    )


def all_parcel_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all owners on every current page. Parcel records include only the first owner."""
    return details.extract_owners(Tables(spark, data_dir).pages())


def assessment_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assessment stages on every current page, with the change in the total at each stage."""
    return details.extract_assessment_stages(Tables(spark, data_dir).pages())


def billing_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the billing table of every current page into a ledger with one typed amount per line and instalment."""
    return details.billing_ledger(Tables(spark, data_dir).pages())


def levy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate levies by taxing body and tax year across all current pages."""
    return details.summarize_levies(Tables(spark, data_dir).pages())


def billing_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current pages with shifted billing rows, where extraction would silently read the wrong amount."""
    return audits.find_shifted_billing_rows(Tables(spark, data_dir).pages())


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of record fields between consecutive parseable captures of each page."""
    return audits.find_field_changes(Tables(spark, data_dir).pages())


def recover_drifted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from current pages with layout drift, using field profiles learned from accepted pages."""
    return recovery.recover_records(Tables(spark, data_dir).pages())
