"""Cast raw page text to typed records, and deduplicate them to one current record per key."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.functions.numbers import parse_amount
from platbook.functions.text import clean_text, has_value, normalize_whitespace
from platbook.operators.ordering import get_latest_per_key
from platbook.schema import (
    AMOUNT_COLUMNS,
    AMOUNT_TYPES,
    PAGE_FIELDS,
    RECORD_COLUMNS,
    RECORD_KEY,
)

# These fields are uppercased in current records so that they can be used as grouping keys.
CASE_INSENSITIVE_FIELDS = (
    "parcel_address",
    "owner",
    "owner_address",
    "sale_status",
    "tax_status",
    "township",
)


@cache
def typed_value(name: str) -> Column:
    """Convert a raw record column to cleaned text or a decimal. Missing or unparseable values become null."""
    if name in AMOUNT_TYPES:
        return parse_amount(name, AMOUNT_TYPES[name])
    return F.col(name) if name == "year" else clean_text(name)


@cache
def _normalize_for_comparison(name: str) -> Column:
    return (
        F.upper(typed_value(name))
        if name in CASE_INSENSITIVE_FIELDS
        else typed_value(name)
    ).alias(name)


@cache
def _count_unparsed_amounts() -> Column:
    unparsed_flags = [
        (F.isnull(name) & has_value(f"raw.{name}")).cast("int")
        for name in AMOUNT_COLUMNS
    ]
    return sum(unparsed_flags[1:], unparsed_flags[0])


def cast_records(raw_records: DataFrame) -> DataFrame:
    """Cast raw records and add ``unparsed``, the number of amounts per record that were present but failed to parse."""
    typed = raw_records.withColumns(
        {
            "raw": F.struct(*AMOUNT_COLUMNS),
            **{name: typed_value(name) for name in RECORD_COLUMNS},
        }
    )
    return typed.withColumn("unparsed", _count_unparsed_amounts()).drop("raw")


def current(
    raw_records: DataFrame, *aggregates: Column, order: str = "record_no"
) -> DataFrame:
    """Return the entire latest record per parcel and year, typed, with optional aggregates over all its versions.

    Records without a parcel number are dropped. Columns the caller does not use are pruned, so are never read or cast.
    """
    key_columns = (normalize_whitespace("parcel_number").alias("parcel_number"), "year")
    records = raw_records.filter(has_value("parcel_number")).select(
        *key_columns, *map(_normalize_for_comparison, PAGE_FIELDS), order
    )
    return get_latest_per_key(records, RECORD_KEY, [order], *aggregates)


def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert current records by key. An incoming record overwrites every field of the existing one.

    ``action`` holds the result per key: ``inserted``, ``updated``, ``unchanged`` or ``kept`` (no incoming record).
    """
    old = existing.select(*RECORD_KEY, F.struct(*PAGE_FIELDS).alias("old"))
    new = incoming.select(*RECORD_KEY, F.struct(*PAGE_FIELDS).alias("new"))
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "kept")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    merged = old.join(new, list(RECORD_KEY), "full").withColumn(
        "fields", F.coalesce("new", "old")
    )
    return merged.select(*RECORD_KEY, "fields.*", action.alias("action"))
