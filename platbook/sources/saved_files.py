"""Readers for raw files saved by a browser or crawler: downloaded listings and HTML pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.functions.cells import position_of
from platbook.functions.csv_text import csv_problem, csv_values
from platbook.functions.keys import (
    DEFAULT_SITE,
    parcel_url,
    extract_url_parcel,
    extract_url_year,
)
from platbook.operators.columns import with_columns_once
from platbook.schema import LISTING_HEADINGS
from platbook.sources.file_trees import read_binary_files
from platbook.sources.files import qualify_path


def get_small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for listing and reading many small files. Spark's defaults are tuned for a few large files."""
    return {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }


def read_pages(
    spark: SparkSession,
    pages_dir: str,
    site: str = DEFAULT_SITE,
    *,
    deferred: bool = False
) -> DataFrame:
    """Read each ``<parcel>/<year>.html`` file as a capture with its key and size, using its mtime as ``fetched_at``.

    ``pages_dir`` may be a glob such as ``pages/02*`` to select a single township. If ``deferred``, ``html`` is omitted
    where the file system allows it, and ``with_panels`` reads each file in the same process that parses it.
    """
    parcel = extract_url_parcel("path")
    year = F.regexp_replace(extract_url_year("path"), r"\.html\z", "")
    files = read_binary_files(spark, str(pages_dir), ".html", deferred=deferred)
    html_cols = (
        [F.make_valid_utf8(F.col("content").cast("string")).alias("html")]
        if "content" in files.columns
        else []
    )
    return files.select(
        "path",
        F.xxhash64("path").alias("capture_id"),
        F.col("modificationTime").alias("fetched_at"),
        parcel.alias("parcel"),
        year.alias("year"),
        parcel_url(parcel, year, site).alias("url"),
        *html_cols,
        F.col("length").alias("html_bytes"),
    )


def parse_listing(records: DataFrame) -> DataFrame:
    """Parse downloaded data records into listing rows and flag any ``problem``.

    Empty values become null and all others are unchanged. Columns are matched by header name and may be missing. If
    the year or account number header is not found, the first or second column is used, respectively.
    """
    default_positions = {"year": 0, "account_number": 1}
    rows = with_columns_once(
        records.filter("row_no > 0"), {"values": csv_values(F.col("record"))}
    )
    column_exprs = {
        name: F.nullif(
            F.get(
                "values",
                F.coalesce(
                    position_of("header", heading), F.lit(default_positions.get(name))
                ),
            ),
            F.lit(""),
        )
        for name, heading in LISTING_HEADINGS.items()
    }
    return rows.withColumns(
        {**column_exprs, "problem": csv_problem("record", "values", "header")}
    ).drop("values", "header")


def with_relative_path(records: DataFrame, base_dir: str) -> DataFrame:
    """Make each ``file`` path relative to ``base_dir``, leaving paths outside it unchanged."""
    prefix = qualify_path(records.sparkSession, base_dir) + "/"
    file = F.col("file")
    relative_path = F.substr(file, F.lit(len(prefix) + 1))
    return records.withColumn(
        "file", F.when(file.startswith(prefix), relative_path).otherwise(file)
    )
