"""Incremental loading of the archives. Each run extracts only the keys that have no record yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.listing.worklist import get_pending_keys
from platbook.operators.ordering import with_position
from platbook.pages.outcomes import (
    get_record_columns,
    select_records,
    select_rejects,
    extract_worklist_outcomes,
)
from platbook.schema import PAGE_FIELDS
from platbook.sources.files import qualify_path
from platbook.sources.loading import LINEAGE_COLUMNS, AppendOnlyTable
from platbook.sources.outputs import Output
from platbook.sources.tables import Tables
from platbook.sources.workspace import checkpoint


class IncrementalCollection:
    """Manage a data directory's record and reject archives, and each run's outcomes and remaining worklist.

    A run writes its outcomes to ``runs`` atomically, appends any that are missing from the archives, and finally
    writes its ``remaining_worklist``, which marks it as finished. It can therefore resume after any interruption.
    """

    def __init__(self, tables: Tables):
        self.records = AppendOnlyTable(tables, "record_archive")
        self.rejects = AppendOnlyTable(tables, "reject_archive")
        self.runs = Output(tables.spark, f"{tables.data_dir}/runs")
        self.remaining = Output(tables.spark, f"{tables.data_dir}/remaining_worklist")

    def start_from(self, source: Tables) -> None:
        """Seed the archives from another data directory, unless a run already exists."""
        if not self.runs.parts():
            lineage_exprs = (
                "_metadata.file_path as origin",
                "_metadata.row_index as origin_row",
                "0L as origin_hash",
            )
            for archive in (self.records, self.rejects):
                if qualify_path(
                    source.spark, source.path(archive.name)
                ) != qualify_path(source.spark, archive.path):
                    archive.append_new(
                        source.read(archive.name).selectExpr("*", *lineage_exprs)
                    )

    def is_finished(self, run_no: int) -> bool:
        """Return whether the run has completed."""
        return run_no in self.remaining.parts()

    def run(self, run_no: int, worklist: DataFrame, pages: DataFrame) -> None:
        """Extract the worklist keys that have no record, and append each outcome to the record or reject archive."""
        if run_no not in self.runs.parts():
            pending_keys = checkpoint(
                self._unrecorded(worklist).selectExpr("parcel", "string(year)", "url")
            )
            outcomes = checkpoint(
                extract_worklist_outcomes(pending_keys, pages).withColumn(
                    "rejected", F.isnotnull("error")
                )
            )
            numbered, _ = with_position(
                outcomes, ["rejected", "parcel", "year"], "place"
            )
            record_no = F.when(
                ~F.col("rejected"),
                F.col("place") + self.records.next_number("record_no"),
            )
            self.runs.write(
                numbered.withColumns({"run_no": F.lit(run_no), "record_no": record_no}),
                run_no,
            )
        lineage_exprs = (
            f"'run {run_no}' as origin",
            "place as origin_row",
            "0L as origin_hash",
        )
        outcomes = self.runs.read([run_no]).selectExpr("*", *lineage_exprs)
        self.records.append_new(select_records(outcomes, "record_no", *LINEAGE_COLUMNS))
        self.rejects.append_new(select_rejects(outcomes, *LINEAGE_COLUMNS))
        self.remaining.write(self._unrecorded(worklist), run_no)

    def outcomes(self) -> DataFrame:
        """Return the extracted record or error for each key in each run."""
        all_outcomes = self.runs.read_all().select(
            "run_no", "record_no", "error", *get_record_columns()
        )
        return all_outcomes.select(
            "run_no", "parcel_number", "year", "record_no", *PAGE_FIELDS, "error"
        )

    def _unrecorded(self, worklist: DataFrame) -> DataFrame:
        return get_pending_keys(worklist, self.records.read(), self.rejects.read())
