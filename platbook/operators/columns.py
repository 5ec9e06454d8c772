"""Helpers for column expressions that are expensive to build or evaluate."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(frame: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate each column only once per row, even if later filters reference it.

    Predicate pushdown copies projected expressions into the filter. The columns here come from a generator, which
    Spark cannot push such a filter below. The new columns come last in the result.
    """
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select(
        *(quoted(name) for name in frame.columns if name not in columns),
        F.inline(F.array(row))
    )


def constant(value: list | dict, data_type: str) -> Column:
    """Build a literal from nested lists and dicts. Unlike ``lit``, this takes one JVM call regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"
