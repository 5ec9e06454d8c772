"""Jobs that search the listing, load its exports, and plan extraction runs from it."""

from pyspark.sql import DataFrame, SparkSession

from platbook.functions.keys import DEFAULT_SITE, normalize_parcel_id
from platbook.listing import exports, worklist
from platbook.listing.worklist import DEFAULT_TOWNSHIPS, build_township_worklist
from platbook.operators import ordering, sampling
from platbook.operators.sizing import checkpoint_and_measure
from platbook.reporting import log
from platbook.sources.outputs import Output, publish
from platbook.sources.tables import Tables
from platbook.sources.workspace import checkpoint, resolve_output_dir


def search_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    townships: tuple[str, ...] = DEFAULT_TOWNSHIPS,
    years: tuple[int, ...] = (2023, 2024),
) -> DataFrame:
    """Filter the listing by township and tax year, normalizing account numbers to parcel numbers.

    If ``years`` is empty, all years are included.
    """
    filtered = worklist.filter_years(
        worklist.filter_townships(Tables(spark, data_dir).listing(), townships), years
    )
    return worklist.normalize_listing(filtered)


def head_rows(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Preview the first listing rows, each with the parcel number derived from its account number."""
    first_rows = sampling.head_rows(
        Tables(spark, data_dir).listing(), ["line_no"], rows
    )
    return first_rows.withColumn("parcel", normalize_parcel_id("account_number"))


def township_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    townships: tuple[str, ...] = DEFAULT_TOWNSHIPS,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Return the key and page URL of every listing row in the given townships, for all years, and log the count."""
    keys = build_township_worklist(Tables(spark, data_dir).listing(), townships, site)
    log.info("The worklist has %d keys, repeats included.", keys.count())
    return keys


def worklist_key_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    townships: tuple[str, ...] = DEFAULT_TOWNSHIPS,
) -> DataFrame:
    """Count keys, duplicates and invalid rows, per township and in total, to estimate the size of a run."""
    return worklist.count_keys(
        build_township_worklist(Tables(spark, data_dir).listing(), townships)
    )


def assign_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    townships: tuple[str, ...] = DEFAULT_TOWNSHIPS,
    batches: int = 10,
) -> DataFrame:
    """Split the worklist into consecutive batches of nearly equal size, in listing order."""
    keys = build_township_worklist(Tables(spark, data_dir).listing(), townships).select(
        "line_no", "parcel", "year"
    )
    return ordering.assign_batches(keys, ["line_no"], batches)


def stride_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    townships: tuple[str, ...] = DEFAULT_TOWNSHIPS,
    step: int = 1000,
) -> DataFrame:
    """Sample worklist keys at a fixed interval in listing order, starting with the first, for a spot check."""
    keys = build_township_worklist(Tables(spark, data_dir).listing(), townships).select(
        "line_no", "parcel", "year"
    )
    return sampling.stride_sample(keys, ["line_no"], step, "key_index").select(
        "key_index", *keys.columns
    )


def resume_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    townships: tuple[str, ...] = DEFAULT_TOWNSHIPS,
    site: str = DEFAULT_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish ``remaining_worklist``: the valid keys that have no record yet, including previously rejected keys."""
    tables = Tables(spark, data_dir)
    keys = build_township_worklist(tables.listing(), townships, site)
    pending_keys = worklist.get_pending_keys(keys, tables.archive(), tables.rejects())
    return publish(
        pending_keys, f"{resolve_output_dir(spark, output_dir)}/remaining_worklist"
    )


def export_to_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    skip: int = exports.LEADING_RECORDS,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Return the keys and page URLs in the listing exports, in file order, and log the count.

    The first ``skip`` records of each file are skipped unconditionally. The default covers the header and the spacer
    line that the site usually writes; if a file has no spacer, its first key is dropped.
    """
    keys = checkpoint_and_measure(
        exports.extract_export_keys(Tables(spark, data_dir).exports(), skip, site).drop(
            "exported_at"
        )
    )
    log.info("The downloads hold %d keys, repeats included.", keys.rows)
    return keys.frame


def read_listing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all listing exports by their headers into one table of string values, retaining malformed records."""
    return exports.parse_export_rows(Tables(spark, data_dir).exports()).drop(
        "exported_at"
    )


def merge_listing_exports(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert later exports into the listing and publish the result as ``merged_listing``.

    Keeps the latest row per parcel and year, also considering rows from earlier merges into the same directory. Rows
    that are truncated or have no valid key are written to ``left_out``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    tables = Tables(spark, data_dir)
    candidates = checkpoint(
        exports.build_merge_candidates(tables.listing(), tables.exports())
    )
    publish(candidates.filter("problem is not null"), f"{output_root}/left_out")
    store = Output(spark, f"{output_root}/merged_listing")
    merged = store.write(
        exports.merge_listing(
            candidates, store.read_newest() if store.parts() else None
        )
    )
    return merged.select(
        "parcel", "year", *exports.LISTING_VALUE_COLUMNS, "export_id", "action"
    )
