"""Jobs that run, retry and audit the main extraction of records and rejects from the listing and stored pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.analysis import land_use
from platbook.functions.keys import DEFAULT_SITE, parcel_url, parse_year
from platbook.listing.exports import upsert_listing
from platbook.listing.worklist import (
    DEFAULT_TOWNSHIPS,
    filter_townships,
    with_key,
    build_township_worklist,
)
from platbook.pages.audits import find_listing_mismatches
from platbook.pages.outcomes import (
    count_outcomes,
    get_record_columns,
    select_records,
    select_rejects,
    extract_worklist_outcomes,
)
from platbook.pages.runs import RunOutputs, ResumableRun
from platbook.records import cleaning
from platbook.records.collection import IncrementalCollection
from platbook.records.rejects import find_unresolved_keys
from platbook.schema import RECORD_COLUMNS, RECORD_KEY
from platbook.sources.outputs import CsvOutput, Output, publish
from platbook.sources.tables import Tables
from platbook.sources.workspace import checkpoint, resolve_output_dir


def _extract_outcomes(
    tables: Tables, townships: tuple[str, ...], site: str
) -> DataFrame:
    return extract_worklist_outcomes(
        build_township_worklist(tables.listing(), townships, site), tables.pages()
    )


def extract_parcel_records(
    spark: SparkSession,
    data_dir: str,
    *,
    townships: tuple[str, ...] = DEFAULT_TOWNSHIPS,
    site: str = DEFAULT_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract the ownership, assessment and tax record for every listed parcel and year from its current page.

    Each listing row produces exactly one record or one reject, which is appended to the ``records`` or ``rejects``
    CSV output. Returns the records with their listing line numbers.
    """
    outputs = RunOutputs(spark, resolve_output_dir(spark, output_dir))
    return select_records(
        outputs.append(_extract_outcomes(Tables(spark, data_dir), townships, site)),
        "line_no",
    )


def extract_parcel_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    townships: tuple[str, ...] = DEFAULT_TOWNSHIPS,
    site: str = DEFAULT_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Find the listed keys that fail extraction and append each, with its first error, to the ``rejects`` CSV."""
    rejects = checkpoint(
        select_rejects(
            _extract_outcomes(Tables(spark, data_dir), townships, site), "line_no"
        )
    )
    RunOutputs(spark, resolve_output_dir(spark, output_dir)).rejects.write(
        rejects.drop("line_no")
    )
    return rejects


def batched_extraction_run(
    spark: SparkSession,
    data_dir: str,
    *,
    townships: tuple[str, ...] = DEFAULT_TOWNSHIPS,
    site: str = DEFAULT_SITE,
    batches: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the extraction in consecutive batches, writing and profiling both outputs after each batch.

    Rerunning with the same ``output_dir`` resumes from the first incomplete batch. Returns one row per batch.
    """
    tables = Tables(spark, data_dir)
    run = ResumableRun(spark, resolve_output_dir(spark, output_dir), batches)
    return run.run(
        build_township_worklist(tables.listing(), townships, site), tables.pages()
    )


def listing_to_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    townships: tuple[str, ...] = DEFAULT_TOWNSHIPS,
    site: str = DEFAULT_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the extraction end to end, write ``records`` and ``rejects`` as CSV, and profile this run's output."""
    outputs = RunOutputs(spark, resolve_output_dir(spark, output_dir))
    part_no = outputs.next_part()
    outputs.append(_extract_outcomes(Tables(spark, data_dir), townships, site), part_no)
    return outputs.profile([part_no])


def outcome_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    townships: tuple[str, ...] = DEFAULT_TOWNSHIPS,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Count extraction outcomes by township and tax year. Invalid years are grouped under null."""
    outcomes = _extract_outcomes(Tables(spark, data_dir), townships, site).withColumn(
        "year", parse_year("year")
    )
    return count_outcomes(outcomes, ["township_code", "year"])


def listing_page_mismatches(
    spark: SparkSession,
    data_dir: str,
    *,
    townships: tuple[str, ...] = DEFAULT_TOWNSHIPS,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Report owner, site address and township mismatches between the pages and the listing."""
    tables = Tables(spark, data_dir)
    keyed_listing = with_key(filter_townships(tables.listing(), townships), site)
    return find_listing_mismatches(
        extract_worklist_outcomes(keyed_listing, tables.pages()), tables.townships()
    )


def upsert_parcel_records(
    spark: SparkSession,
    data_dir: str,
    *,
    townships: tuple[str, ...] = DEFAULT_TOWNSHIPS,
    site: str = DEFAULT_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert newly extracted records into ``record_store``, so that reruns update records without duplicating them.

    A new store is seeded with the archive's current records. The merge is published atomically, and the run's
    rejects are written to the ``rejects`` CSV. Returns the merged store with the ``action`` taken for each key.
    """
    output_root = resolve_output_dir(spark, output_dir)
    tables = Tables(spark, data_dir)
    store = Output(spark, f"{output_root}/record_store")
    if not store.parts():
        store.write(cleaning.current(tables.records()).select(*RECORD_COLUMNS))
    outcomes = checkpoint(_extract_outcomes(tables, townships, site))
    RunOutputs(spark, output_root).rejects.write(select_rejects(outcomes))
    incoming = cleaning.current(select_records(outcomes, "line_no"), order="line_no")
    merged = checkpoint(cleaning.upsert(store.read_newest(), incoming))
    store.write(merged.drop("action"))
    return merged


def land_use_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    townships: tuple[str, ...] = DEFAULT_TOWNSHIPS,
    site: str = DEFAULT_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build ``land_use_panel`` (land use, owner and value per parcel and year) from the listing, pages and archive.

    Runs ``upsert_parcel_records`` first, which writes ``record_store`` and ``rejects`` to the same output directory.
    """
    output_root = resolve_output_dir(spark, output_dir)
    store = upsert_parcel_records(
        spark, data_dir, townships=townships, site=site, output_dir=output_root
    )
    return publish(
        land_use.panel(store, Tables(spark, data_dir).property_classes()),
        f"{output_root}/land_use_panel",
    )


def incremental_collection(
    spark: SparkSession,
    data_dir: str,
    *,
    townships: tuple[str, ...] = DEFAULT_TOWNSHIPS,
    site: str = DEFAULT_SITE,
    runs: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally load the archives in ``output_dir``, with each run extracting only the keys that have no record.

    The archives are seeded from those in ``data_dir``. The first run uses the loaded listing, and later runs also
    merge in the exports available at that time. Completed runs are skipped, so to add another, rerun the job with a
    higher ``runs`` value. Returns the outcome of every key in every run.
    """
    tables = Tables(spark, data_dir)
    collection = IncrementalCollection(
        Tables(spark, resolve_output_dir(spark, output_dir))
    )
    collection.start_from(tables)
    for run_no in range(1, runs + 1):
        if not collection.is_finished(run_no):
            listing = (
                tables.listing()
                if run_no == 1
                else upsert_listing(tables.listing(), tables.exports())
            )
            collection.run(
                run_no,
                checkpoint(build_township_worklist(listing, townships, site)),
                tables.pages(),
            )
    return collection.outcomes()


def retry_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    site: str = DEFAULT_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Retry unresolved keys from earlier runs against the current page store, and return one row per key.

    Recovered records are appended to the ``records`` CSV unless already present. Keys that fail again are written as
    the latest part of the ``still_failing`` CSV.
    """
    output_root = resolve_output_dir(spark, output_dir)
    tables = Tables(spark, data_dir)
    keys = find_unresolved_keys(tables.rejects(), tables.archive()).withColumn(
        "year", F.col("year").cast("string")
    )
    worklist = checkpoint(keys.withColumn("url", parcel_url("parcel", "year", site)))
    outcomes = checkpoint(extract_worklist_outcomes(worklist, tables.pages()))

    output = RunOutputs(spark, output_root).records
    recovered = select_records(outcomes)
    if output.parts():
        existing_keys = (
            output.read_all().select(*RECORD_KEY).fillna("", "parcel_number").distinct()
        )
        recovered = recovered.join(existing_keys, list(RECORD_KEY), "left_anti")
    output.write(recovered)
    CsvOutput(spark, f"{output_root}/still_failing").write(select_rejects(outcomes))
    return outcomes.select(*get_record_columns(), "earlier_failures", "error")
