"""Exploratory profiling of CSV files with unknown schemas, using the records from ``sources.csv_files``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.functions.csv_text import csv_values
from platbook.functions.text import null_if_missing
from platbook.operators.columns import with_columns_once
from platbook.operators.profiling import (
    NAME_COLUMN,
    infer_column_types,
    describe,
    sum_value_counts,
)
from platbook.operators.sizing import checkpoint_and_measure
from platbook.sources.workspace import checkpoint


def _cells(records: DataFrame) -> DataFrame:
    """Explode each record into one row per header column. Header cells have a null ``value`` and ``n`` = 0."""
    parsed = with_columns_once(
        records, {"values": F.when(F.col("row_no") > 0, csv_values(F.col("record")))}
    )
    cells = parsed.select("*", F.posexplode("header").alias("col_no", NAME_COLUMN))
    return cells.withColumns(
        {
            "value": null_if_missing(F.get("values", "col_no")),
            "n": F.expr("bigint(row_no > 0)"),
        }
    )


def profile_files(records: DataFrame) -> DataFrame:
    """Compute column statistics across all files. Duplicate headers in a file are numbered from the second one."""
    occurrence = F.size(
        F.filter(
            F.slice("header", 1, F.col("col_no") + 1),
            lambda heading: heading == F.col(NAME_COLUMN),
        )
    )
    name = F.when(
        occurrence > 1, F.format_string("%s (%d)", NAME_COLUMN, occurrence)
    ).otherwise(F.col(NAME_COLUMN))
    cells = _cells(records).withColumns({NAME_COLUMN: name, "dataset": F.lit("files")})
    return describe(checkpoint_and_measure(sum_value_counts(cells))).drop("dataset")


def inspect_files(
    records: DataFrame, file_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` records per file and return their cells, with types inferred from the full columns."""
    records = checkpoint(records.select(file_col, "header", "row_no", "record"))
    types = infer_column_types(_cells(records), [file_col, "col_no"]).withColumnRenamed(
        "rows", "records"
    )

    # The header sorts last and is kept only if the file has no data rows.
    window = Window.partitionBy(file_col).orderBy(
        F.col("row_no") == 0, F.xxhash64(F.lit(seed), file_col, "row_no"), "row_no"
    )
    sampled_records = records.withColumn("lot", F.row_number().over(window)).filter(
        F.col("lot") <= sample_size
    )
    sample_no = F.row_number().over(Window.partitionBy(file_col).orderBy("row_no")) * (
        F.col("row_no") > 0
    ).cast("int")
    sampled_cells = _cells(
        sampled_records.filter("row_no > 0 or lot = 1").withColumn(
            "sample_no", sample_no
        )
    )
    return sampled_cells.join(types, [file_col, "col_no"]).selectExpr(
        file_col,
        "sample_no",
        "col_no",
        NAME_COLUMN,
        "inferred_type",
        "records",
        "nullif(row_no, 0) as row_no",
        "value",
    )
