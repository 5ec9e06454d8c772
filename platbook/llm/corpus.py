"""Corpus table access and helpers for passing input columns through an operator."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.operators.columns import quoted
from platbook.sources.files import literally
from platbook.sources.tables import Tables


class Corpus(Tables):
    """A directory of tables: ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages``, ``conversations``."""

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table by name without enforcing a schema."""
        return self.spark.read.parquet(literally(self.path(name)))


def pack_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct alongside the given working columns to avoid name collisions."""
    row = F.struct(*map(quoted, df.columns))
    return df.select(
        row.alias("row"), *(column.alias(name) for name, column in working_cols.items())
    )


def unpack_columns(
    df: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Unpack the ``row`` struct and add any result columns, overwriting packed columns of the same name."""
    row = F.col("row")
    for name, column in (result_cols or {}).items():
        row = row.withField(quoted(name), column)
    return df.select(row.alias("row")).select("row.*")
