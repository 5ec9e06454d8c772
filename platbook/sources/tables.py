"""Input tables. Each is a file or directory at ``<data_dir>/<name>.parquet``, read with its declared schema."""

from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.schema import TABLE_SCHEMAS
from platbook.sources.files import iter_file_sizes, literally

# Lookup tables up to this size on disk are broadcast. Larger ones are joined like any other table.
CODE_LIST_BYTES = 1 << 20
# Spark scans tables up to this size in very few tasks, although their text is compressed tenfold and is expensive to
# process. They are repartitioned to about BYTES_PER_TASK per task. Larger tables keep their scan partitioning.
SMALL_TABLE_BYTES = 16 << 20
BYTES_PER_TASK = 256 << 10
# A table with at least this many files is treated as large without listing the rest.
MANY_FILES_THRESHOLD = 256


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in one data directory."""

    spark: SparkSession
    data_dir: str

    def listing(self) -> DataFrame:
        """Read the loaded search export: one row per parcel and tax year, sequenced by ``line_no``."""
        return self.spread("parcel_listing")

    def exports(self) -> DataFrame:
        """Read later downloads of the listing: one row per CSV file."""
        return self.spread("listing_exports")

    def captures(self) -> DataFrame:
        """Read the page store: one row per page fetch. A capture can be delivered more than once."""
        return self.read("parcel_pages")

    def pages(self) -> DataFrame:
        """Read the page store, repartitioned if small, for jobs that do expensive HTML parsing."""
        return self.spread("parcel_pages")

    def archive(self) -> DataFrame:
        """Read the raw records appended by earlier runs, sequenced by ``record_no``."""
        return self.read("record_archive")

    def records(self) -> DataFrame:
        """Read the record archive, repartitioned if small, for jobs that do expensive type casting."""
        return self.spread("record_archive")

    def rejects(self) -> DataFrame:
        """Read the keys rejected by earlier runs, with their error messages."""
        return self.read("reject_archive")

    def townships(self) -> DataFrame:
        """Read the township lookup table."""
        return self._code_list("townships")

    def property_classes(self) -> DataFrame:
        """Read the assessor's lookup table that maps each property class to its land use."""
        return self._code_list("property_classes")

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            literally(self.path(name))
        )

    def spread(self, name: str, rows: DataFrame | None = None) -> DataFrame:
        """Read a table, or use the given scan of it, and repartition it for parallelism if it is small."""
        rows = self.read(name) if rows is None else rows
        size_bytes = self._size_within(name, SMALL_TABLE_BYTES) or 0
        num_partitions = min(
            size_bytes // BYTES_PER_TASK, self.spark.sparkContext.defaultParallelism
        )
        return (
            rows.repartition(
                num_partitions, "_metadata.file_name", "_metadata.row_index"
            )
            if num_partitions > 1
            else rows
        )

    def stream(self, name: str, bytes_per_batch: int, *, endless: bool) -> DataFrame:
        """Read a table as a file stream. ``endless`` skips size-based repartitioning, as the table keeps growing."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        # By default Spark ignores new files that are over a week older than the latest file it has seen.
        reader = reader.options(maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d")
        # The file source rejects a plain path that is not a directory, but a glob may match a file or a directory.
        rows = reader.parquet(f"{literally(self.data_dir)}/{name}.parque[t]")
        return rows if endless else self.spread(name, rows)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{name}.parquet"

    def _size_within(self, name: str, limit: int) -> int | None:
        """Return a table's on-disk size in bytes, or ``None`` if it exceeds ``limit`` or has too many files."""
        sizes = list(
            islice(iter_file_sizes(self.spark, self.path(name)), MANY_FILES_THRESHOLD)
        )
        return (
            sum(sizes)
            if len(sizes) < MANY_FILES_THRESHOLD and sum(sizes) <= limit
            else None
        )

    def _code_list(self, name: str) -> DataFrame:
        lookup_df = self.read(name)
        return (
            lookup_df
            if self._size_within(name, CODE_LIST_BYTES) is None
            else F.broadcast(lookup_df)
        )
