"""Job outputs that support atomic append and replace on any file system, without deleting data.

An output is a directory of numbered parts, ``<number>-<attempt>/``. Each write attempt gets its own directory, which
is committed only once Spark writes its ``_SUCCESS`` marker. Readers therefore never see an incomplete part, and a
restarted job can tell which parts it still has to write. An output supports one writer at a time.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platbook.reporting import log
from platbook.session import CODEGEN_SETTINGS, default_settings
from platbook.sources.csv_files import read_csv, write_csv
from platbook.sources.files import SUCCESS_MARKER_SETTING, literally, glob_paths


class Output:
    """A Parquet output. Read all parts for append semantics, or only the latest part for replace semantics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.partition_by = list(partition_by)

    def parts(self) -> dict[int, str]:
        """Return the directory of each committed part, keyed by part number."""
        markers = glob_paths(self.spark, f"{literally(self.path)}/[0-9]*-*/_SUCCESS")
        part_dirs = [marker.rpartition("/")[0] for marker in markers]
        return {
            int(part_dir.rpartition("/")[2].partition("-")[0]): part_dir
            for part_dir in part_dirs
        }

    def add(self, df: DataFrame, part_number: int | None = None) -> str:
        """Write the given part (by default the next one) unless it is already committed, and return its directory."""
        parts = self.parts()
        if part_number is None:
            part_number = max(parts, default=0) + 1
        if part_number not in parts:
            parts[part_number] = (
                f"{self.path}/{part_number:06d}-{uuid.uuid4().hex[:12]}"
            )
            with default_settings(df.sparkSession, CODEGEN_SETTINGS):
                self._write(df, parts[part_number])
            log.info("Wrote %s", parts[part_number])
        return parts[part_number]

    def write(self, df: DataFrame, part_number: int | None = None) -> DataFrame:
        """Write a part with ``add`` and read it back."""
        return self._read([literally(self.add(df, part_number))], df.schema)

    def read(self, part_numbers: Sequence[int]) -> DataFrame:
        """Read the committed parts with the given numbers."""
        return self.read_folders(
            [
                part_dir
                for number, part_dir in self.parts().items()
                if number in part_numbers
            ]
        )

    def read_all(self) -> DataFrame:
        """Read all committed parts."""
        return self.read_folders(list(self.parts().values()))

    def read_newest(self) -> DataFrame:
        """Read the committed part with the highest number."""
        parts = self.parts()
        return self.read_folders([parts[max(parts)]] if parts else [])

    def read_folders(self, part_dirs: list[str]) -> DataFrame:
        """Read the parts in the given directories."""
        if part_dirs:
            return self._read(list(map(literally, part_dirs)), self.schema)
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _write(self, df: DataFrame, part_dir: str) -> None:
        df.write.option(SUCCESS_MARKER_SETTING, True).parquet(
            part_dir, partitionBy=self.partition_by or None
        )

    def _read(self, part_dirs: list[str], schema: StructType | str | None) -> DataFrame:
        return self.spark.read.load(part_dirs, "parquet", schema)


class CsvOutput(Output):
    """An output whose parts are spreadsheet-style CSV files."""

    def read_numbered(self, part_numbers: Sequence[int], part_col: str) -> DataFrame:
        """Read the given committed parts, adding each row's part number as ``part_col``."""
        parts = self.parts()
        part_expr = f"int(regexp_extract(_metadata.file_path, '/([0-9]+)-[^/]+/[^/]+$')) as {part_col}"
        return read_csv(
            self.spark,
            [literally(parts[number]) for number in part_numbers],
            self.schema,
            part_expr,
        )

    def _write(self, df: DataFrame, part_dir: str) -> None:
        write_csv(df, part_dir)

    def _read(self, part_dirs: list[str], schema: StructType | str | None) -> DataFrame:
        return read_csv(self.spark, part_dirs, schema)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as the latest version of the table at ``path`` and read it back."""
    return Output(df.sparkSession, path).write(df)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table at ``path``."""
    return Output(spark, path).read_newest()
