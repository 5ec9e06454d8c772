"""Jobs that read raw files instead of the input tables. ``data_dir`` is the directory containing the files."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.functions.keys import DEFAULT_SITE
from platbook.listing.exports import parse_listing_rows
from platbook.listing.worklist import with_key
from platbook.operators import inspection
from platbook.operators.sizing import lookup_join
from platbook.pages.captures import CAPTURE_ORDER
from platbook.pages.outcomes import select_records, extract_worklist_outcomes
from platbook.pages.runs import RunOutputs
from platbook.reporting import log
from platbook.session import default_settings
from platbook.sources import loading
from platbook.sources.csv_files import read_csv_records, split_csv_records
from platbook.sources.files import literally
from platbook.sources.outputs import publish
from platbook.sources.saved_files import (
    parse_listing,
    read_pages,
    get_small_file_settings,
    with_relative_path,
)
from platbook.sources.tables import Tables
from platbook.sources.workspace import checkpoint, resolve_output_dir


def _resolve_path(base_dir: str, path: str) -> str:
    """Resolve ``path`` against ``base_dir`` unless it is absolute."""
    return str(path) if ":/" in str(path) else posixpath.join(base_dir, path)


def read_page_files(
    spark: SparkSession,
    data_dir: str,
    *,
    site: str = DEFAULT_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Compact saved ``<parcel>/<year>.html`` files into the ``pages`` table, which is much faster to scan."""
    with default_settings(spark, get_small_file_settings(spark)):
        pages = read_pages(spark, data_dir, site).drop("path")
        return publish(pages, f"{resolve_output_dir(spark, output_dir)}/pages").drop(
            *CAPTURE_ORDER
        )


def read_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read downloaded ``.csv`` listings into one table, using each file's own header and flagging malformed records."""
    return parse_listing_rows(
        with_relative_path(read_csv_records(spark, str(data_dir)), data_dir)
    )


def extract_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    download: str = "listing",
    page_folder: str = "pages",
    output_dir: str | None = None,
) -> DataFrame:
    """Run the main extraction directly on a downloaded listing and a directory of saved pages.

    Every row of the download is processed, since the search that produced it already filtered by township. Records
    and rejects are appended to the ``records`` and ``rejects`` CSV outputs, and the records are returned. Listing
    rows that are truncated or have the wrong number of fields are also published as ``malformed_records``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    keyed_listing = with_key(
        parse_listing(read_csv_records(spark, _resolve_path(data_dir, download))),
        DEFAULT_SITE,
    )
    # The rows are read several times, so checkpoint them, keeping only the computed key for well-formed rows.
    parse_error = F.when(
        F.isnotnull("problem"), F.struct("file", "row_no", "record", "problem")
    )
    worklist = checkpoint(
        keyed_listing.select("parcel", "year", "url", parse_error.alias("fault"))
    )
    malformed = worklist.filter("fault is not null").select("fault.*")
    log.info(
        "The download has %d malformed records.",
        publish(malformed, f"{output_root}/{loading.MALFORMED_TABLE}").count(),
    )
    with default_settings(spark, get_small_file_settings(spark)):
        pages = read_pages(spark, _resolve_path(data_dir, page_folder), deferred=True)
        outcomes = extract_worklist_outcomes(worklist.drop("fault"), pages)
        return select_records(RunOutputs(spark, output_root).append(outcomes))


def load_input_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    download: str = "listing",
    page_folder: str = "pages",
    site: str = DEFAULT_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Load a downloaded listing and a directory of saved pages into the two input tables used by downstream jobs.

    Writes ``parcel_listing``, ``parcel_pages`` and ``malformed_records`` to ``output_dir``. Subsequent loads append
    only new records and new or changed pages. Returns each listing row with capture statistics for its page.
    """
    tables = Tables(spark, resolve_output_dir(spark, output_dir))
    loading.load_listing(
        read_csv_records(spark, _resolve_path(data_dir, download)), tables
    )
    with default_settings(spark, get_small_file_settings(spark)):
        loading.load_pages(
            read_pages(spark, _resolve_path(data_dir, page_folder), site), tables
        )

    # The aggregation sorts its input, so replace the HTML with its size first.
    page_sizes = tables.captures().select(
        "url", *CAPTURE_ORDER, F.octet_length("html").cast("bigint").alias("size")
    )
    latest_size = F.max_by("size", F.struct(*CAPTURE_ORDER))
    capture_stats = page_sizes.groupBy("url").agg(
        F.count("*").alias("captures"), latest_size.alias("html_bytes")
    )
    listing = tables.listing()
    keyed_listing = with_key(listing.withColumn("listed", F.struct("*")), site).select(
        "listed.*", "url"
    )
    return (
        lookup_join(keyed_listing, capture_stats, ["url"])
        .fillna(0, "captures")
        .select(*listing.columns, *capture_stats.columns)
    )


def load_result_files(
    spark: SparkSession,
    data_dir: str,
    *,
    records_name: str = "parcel_records.csv",
    rejects_name: str = "missed_records.csv",
    output_dir: str | None = None,
) -> DataFrame:
    """Load flat record and reject files, which other programs may keep appending to, into the two archives.

    Files are matched by name recursively under ``data_dir``. Only rows not yet in ``output_dir`` are appended.
    Unparseable rows are written to ``malformed_records`` with the reason. Returns the union of both archives.
    """
    records, rejects = (
        read_csv_records(spark, str(data_dir), name)
        for name in (records_name, rejects_name)
    )
    tables = Tables(spark, resolve_output_dir(spark, output_dir))
    loading.load_records(records, tables)
    loading.load_rejects(rejects, tables)
    archived_rejects = (
        tables.rejects()
        .toDF("parcel_number", "year_text", "error")
        .withColumn("dataset", F.lit("rejects"))
    )
    return (
        tables.archive()
        .selectExpr("'records' as dataset", "*")
        .unionByName(archived_rejects, allowMissingColumns=True)
    )


def archive_run_outputs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV outputs of extraction runs into the tables used by the analysis and maintenance jobs.

    Appends any runs missing from ``record_archive`` and ``reject_archive`` in ``output_dir``. Records are numbered
    in run order, so a record from a later run supersedes earlier ones. Returns all records.
    """
    outputs = RunOutputs(spark, data_dir)
    tables = Tables(spark, resolve_output_dir(spark, output_dir))
    if not (outputs.records.parts() and outputs.rejects.parts()):
        raise FileNotFoundError(
            f"No run has saved both outputs in {data_dir}. Flat files need load_result_files."
        )
    for output, load in [
        (outputs.records, loading.load_records),
        (outputs.rejects, loading.load_rejects),
    ]:
        load(
            read_csv_records(spark, list(map(literally, output.parts().values()))),
            tables,
        )
    return tables.archive()


def profile_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of arbitrary CSV files, such as a new download or an earlier output, by header name."""
    return inspection.profile_files(read_csv_records(spark, str(data_dir)))


def inspect_csv_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    rows: int = 7,
    seed: int = 42,
) -> DataFrame:
    """Inspect CSV files with an unknown schema, returning inferred column types and a random sample for each file.

    Reads the CSV files at the ``files`` path if given, and the exports in the ``listing_exports`` table otherwise.
    """
    if files is None:
        return inspection.inspect_files(
            split_csv_records(Tables(spark, data_dir).exports()),
            "export_id",
            rows,
            seed,
        )
    records = with_relative_path(
        read_csv_records(spark, _resolve_path(data_dir, files)), data_dir
    )
    return inspection.inspect_files(records, "file", rows, seed)
