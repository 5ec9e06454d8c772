"""Idempotent, restartable loads into the tables of a data directory.

Every row is stored with three lineage columns that other readers do not see. A load appends only rows whose lineage
key is not in the table, so it needs no separate state and fills in whatever an interrupted load missed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from platbook.functions.cells import position_of
from platbook.functions.csv_text import csv_problem, csv_values
from platbook.functions.keys import parse_year
from platbook.operators.columns import with_columns_once
from platbook.operators.ordering import with_position
from platbook.operators.sizing import lookup_join
from platbook.reporting import log
from platbook.schema import RECORD_COLUMNS, REJECT_COLUMNS, TABLE_SCHEMAS
from platbook.session import CODEGEN_SETTINGS, default_settings
from platbook.sources.files import literally, glob_paths
from platbook.sources.saved_files import parse_listing
from platbook.sources.tables import Tables
from platbook.sources.workspace import checkpoint

# A row's source file or run, its position in that source, and a content hash for change detection.
LINEAGE_COLUMNS = ["origin", "origin_row", "origin_hash"]
MALFORMED_TABLE = "malformed_records"

_SCHEMAS = {**TABLE_SCHEMAS, MALFORMED_TABLE: "record string, problem string"}


class AppendOnlyTable:
    """An append-only table that supports one writer at a time."""

    def __init__(self, tables: Tables, name: str):
        self.spark = tables.spark
        self.name = name
        self.path = tables.path(name)
        self.schema = (
            f"{_SCHEMAS[name]}, origin string, origin_row bigint, origin_hash bigint"
        )

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return bool(glob_paths(self.spark, literally(self.path)))

    def read(self) -> DataFrame:
        """Read the table with its lineage columns, or return an empty DataFrame if it does not exist yet."""
        if self.exists():
            return self.spark.read.schema(self.schema).parquet(literally(self.path))
        return self.spark.createDataFrame([], self.schema).limit(0)

    def origins_noting_highest(
        self, column: str
    ) -> tuple[DataFrame, Observation | None]:
        """Return the stored lineage keys, and an observation that records the column's maximum as they are scanned."""
        lineage_df = self.read().select(*LINEAGE_COLUMNS, column)
        observation = Observation()
        return (
            (lineage_df.observe(observation, F.max(column).alias(column)), observation)
            if self.exists()
            else (lineage_df, None)
        )

    def next_number(self, column: str, observation: Observation | None = None) -> int:
        """Return the next positive sequence number, scanning the column unless ``observation`` holds its maximum."""
        # The observation is empty if Spark skipped a join because one side had no rows.
        if observation is not None and observation._jo.getRow().length():
            max_value = observation.get[column]
        else:
            max_value = (
                self.read().agg(F.max(column)).first()[0] if self.exists() else None
            )
        return max(max_value or 0, 0) + 1

    def missing(
        self, rows: DataFrame, existing_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows whose lineage key is not in the table, or not in ``existing_df`` if given."""
        lineage_df = (self.read() if existing_df is None else existing_df).select(
            *LINEAGE_COLUMNS, F.lit(True).alias("_stored")
        )
        # Rows from files are a union, and Spark would repeat an anti join against all lineage keys for each branch.
        return (
            rows.join(lineage_df, LINEAGE_COLUMNS, "left")
            .filter("_stored is null")
            .drop("_stored")
        )

    def numbered(
        self, rows: DataFrame, sequence_col: str, observation: Observation | None = None
    ) -> DataFrame:
        """Assign the next sequence numbers in lineage order. ``rows`` is read twice, so it should be checkpointed."""
        rows, _ = with_position(
            rows.select(self.read().drop(sequence_col).columns),
            LINEAGE_COLUMNS,
            sequence_col,
        )
        return rows.withColumn(
            sequence_col,
            F.col(sequence_col) + self.next_number(sequence_col, observation),
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows, which must include the table's columns and the lineage columns."""
        metrics = Observation()
        rows.select(self.read().columns).observe(
            metrics, F.count("*").alias("rows")
        ).write.parquet(self.path, "append")
        log.info("Added %d rows to %s.", metrics.get["rows"], self.path)

    def append_new(self, rows: DataFrame, sequence_col: str | None = None) -> None:
        """Append rows with a new lineage key, assigning the next sequence numbers if ``sequence_col`` is given."""
        new_rows = self.missing(rows)
        self.append(
            self.numbered(checkpoint(new_rows), sequence_col)
            if sequence_col
            else new_rows
        )


def load_listing(records: DataFrame, tables: Tables) -> None:
    """Append new downloaded records to ``parcel_listing``. Malformed records are loaded as is and also reported."""
    rows = checkpoint(_with_lineage(parse_listing(records)))
    AppendOnlyTable(tables, MALFORMED_TABLE).append_new(
        rows.filter("problem is not null")
    )
    AppendOnlyTable(tables, "parcel_listing").append_new(rows, "line_no")


def load_pages(pages: DataFrame, tables: Tables) -> None:
    """Append saved pages that are new or have changed since their last load, as the latest captures of their URLs."""
    table = AppendOnlyTable(tables, "parcel_pages")
    incoming_pages = pages.selectExpr(
        "url", "fetched_at", "html", "path as origin", "xxhash64(html) as origin_hash"
    )
    latest_hashes = (
        table.read()
        .groupBy("origin")
        .agg(F.max_by("origin_hash", "capture_id").alias("origin_hash"))
    )
    latest_fetches = (
        table.read().groupBy("url").agg(F.max("fetched_at").alias("newest"))
    )
    new_pages = lookup_join(
        lookup_join(
            incoming_pages, latest_hashes, ["origin", "origin_hash"], "left_anti"
        ),
        latest_fetches,
        ["url"],
    )
    table.append(
        new_pages.withColumns(
            {
                "capture_id": F.monotonically_increasing_id()
                + table.next_number("capture_id"),
                "fetched_at": F.greatest("fetched_at", "newest"),
                "http_status": F.lit(200),
                "origin_row": F.lit(0).cast("bigint"),
            }
        )
    )


def load_records(records: DataFrame, tables: Tables) -> None:
    """Append new rows from record files to ``record_archive``, numbered in path and line order."""
    archive = AppendOnlyTable(tables, "record_archive")
    existing_df, observation = archive.origins_noting_highest("record_no")
    new_records = archive.missing(_with_lineage(records), existing_df)
    rows = _parse_by_header(new_records, RECORD_COLUMNS).withColumn(
        "year", parse_year("year")
    )
    rows = rows.withColumn(
        "problem", F.coalesce("problem", F.when(F.isnull("year"), "bad_year"))
    )
    archive.append(
        archive.numbered(_quarantine_malformed(rows, tables), "record_no", observation)
    )


def load_rejects(records: DataFrame, tables: Tables) -> None:
    """Append new rows from reject files to ``reject_archive``."""
    archive = AppendOnlyTable(tables, "reject_archive")
    archive.append(
        _quarantine_malformed(
            _parse_by_header(archive.missing(_with_lineage(records)), REJECT_COLUMNS),
            tables,
        )
    )


def _with_lineage(records: DataFrame) -> DataFrame:
    lineage_exprs = {
        "origin": F.col("file"),
        "origin_row": F.col("row_no"),
        "origin_hash": F.xxhash64("record"),
    }
    return records.withColumns(lineage_exprs).drop("file", "row_no")


def _quarantine_malformed(rows: DataFrame, tables: Tables) -> DataFrame:
    """Quarantine rows that have a ``problem`` and return the valid rows. The input is computed only once."""
    rows = rows.withColumn("record", F.when(F.isnotnull("problem"), F.col("record")))
    metrics = Observation()
    with default_settings(tables.spark, CODEGEN_SETTINGS):
        rows = checkpoint(rows.observe(metrics, F.count("problem").alias("problems")))
    quarantine_table = AppendOnlyTable(tables, MALFORMED_TABLE)
    if metrics.get["problems"]:
        quarantine_table.append_new(rows.filter("problem is not null"))
    elif not quarantine_table.exists():
        # Create the quarantine table even when nothing is malformed, without scanning the rows.
        quarantine_table.append_new(rows.limit(0))
    return rows.filter("problem is null")


def _parse_by_header(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``columns`` by header name and flag any ``problem``. Header rows are dropped, including repeated ones."""
    parsed_df = with_columns_once(
        records, {"values": csv_values(F.col("record"))}
    ).filter("values != header")
    # Looking up each column in the header costs more than parsing the record, so only do it when the header differs.
    expected_header = F.lit(list(columns))
    header_differs = F.col("header") != expected_header
    reordered_values = F.transform(
        expected_header, lambda name: F.get("values", position_of("header", name))
    )
    missing_column_error = F.when(
        header_differs & (F.size(F.array_except(expected_header, "header")) > 0),
        "column_missing",
    )
    parsed_df = with_columns_once(
        parsed_df,
        {
            "in_order": F.when(header_differs, reordered_values).otherwise(
                F.col("values")
            ),
            "problem": F.coalesce(
                missing_column_error, csv_problem("record", "values", "header")
            ),
        },
    )
    column_exprs = {
        name: F.nullif(F.get("in_order", index), F.lit(""))
        for index, name in enumerate(columns)
    }
    return parsed_df.withColumns(column_exprs).drop("values", "header", "in_order")
