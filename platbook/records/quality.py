"""Data quality checks for collected records: rule violations, completeness, key conflicts and year gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.text import clean_text, has_value
from platbook.operators.sizing import lookup_join
from platbook.records.cleaning import cast_records, typed_value
from platbook.records.history import parcel_history_window
from platbook.records.rejects import count_failures_per_key
from platbook.schema import AMOUNT_TYPES, PAGE_FIELDS, RECORD_KEY

# Maps each rule to a SQL predicate that is true when a typed record violates it. A null result is not a violation.
VALIDATION_RULES = {
    "no_parcel": "parcel_number is null",
    "unreadable_amount": "unparsed > 0",
    "unknown_class": "property_class is not null and class_code is null",
    "unknown_township": "township is not null and township_name is null",
    "negative_acreage": "acreage < 0",
    # The rate is a percentage, so both sides are in cents. This avoids rounding from division.
    "tax_mismatch": "abs(total_tax * 100 - net_taxable * tax_rate) > 1",
    "total_too_low": "dept_rev_val < homesite_val + dwelling_val",
    "unpaid_over_billed": "total_unpaid > total_billed",
}


def with_rule_violations(
    records: DataFrame, townships: DataFrame, property_classes: DataFrame
) -> DataFrame:
    """Add a ``rules`` column listing the ``VALIDATION_RULES`` that each typed record violates."""
    enriched = records.join(
        property_classes.select("class_code"),
        F.expr("property_class = class_code"),
        "left",
    ).join(
        townships.select("township_name").distinct(),
        F.expr("upper(township) = township_name"),
        "left",
    )
    violations = F.concat(
        *(
            F.expr(f"if({condition}, array('{rule}'), array())")
            for rule, condition in VALIDATION_RULES.items()
        )
    )
    return enriched.select(*records.columns, violations.alias("rules"))


def compute_completeness(raw_records: DataFrame) -> DataFrame:
    """Count missing and unparseable raw values per year and page field, and compute the usable share."""
    present_counts = [
        F.count_if(has_value(name)).alias(f"present_{name}") for name in PAGE_FIELDS
    ]
    parsed_counts = [
        F.count(typed_value(name)).alias(f"readable_{name}") for name in AMOUNT_TYPES
    ]
    yearly_counts = raw_records.groupBy("year").agg(
        F.count("*").alias("n_rows"), *present_counts, *parsed_counts
    )
    stack_args = ", ".join(
        f"'{name}', present_{name}, {'readable' if name in AMOUNT_TYPES else 'present'}_{name}"
        for name in PAGE_FIELDS
    )
    unpivoted = yearly_counts.selectExpr(
        "year",
        "n_rows",
        f"stack({len(PAGE_FIELDS)}, {stack_args}) as (column_name, present, usable)",
    )
    metric_exprs = (
        "n_rows - present as missing",
        "present - usable as unreadable",
        "usable / n_rows as usable_share",
    )
    return unpivoted.selectExpr("year", "column_name", "n_rows", *metric_exprs)


def find_key_conflicts(raw_records: DataFrame) -> DataFrame:
    """Return each duplicate key with its number of distinct versions and the fields that differ."""
    normalized = raw_records.withColumn("parcel_number", clean_text("parcel_number"))
    duplicate_keys = (
        normalized.groupBy(*RECORD_KEY)
        .agg(F.count("parcel_number").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    # Duplicate keys are rare, so filter to their rows before casting.
    versions = (
        cast_records(lookup_join(normalized, duplicate_keys, RECORD_KEY, "left_semi"))
        .groupBy(*RECORD_KEY, *PAGE_FIELDS)
        .agg(
            F.count("*").alias("n"),
            F.min("record_no").alias("first"),
            F.max("record_no").alias("last"),
        )
    )
    conflict_template = "min({0}) != max({0}) or count({0}) between 1 and count(1) - 1"
    differing_fields = (
        F.when(F.expr(conflict_template.format(name)), name) for name in PAGE_FIELDS
    )
    return versions.groupBy(*RECORD_KEY).agg(
        F.sum("n").alias("n_rows"),
        F.min("first").alias("first_record_no"),
        F.max("last").alias("last_record_no"),
        F.count("*").alias("distinct_versions"),
        F.concat_ws(",", *differing_fields).alias("differing_fields"),
    )


def find_year_gaps(records: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return each year missing between two current records of a parcel, with its number of logged ``rejects``."""
    year_pairs = records.select(
        "parcel_number",
        F.lag("year").over(parcel_history_window()).alias("year_before"),
        "year",
    )
    gaps = year_pairs.filter("year_before + 1 < year").selectExpr(
        "parcel_number",
        "explode(sequence(year_before + 1, year - 1)) as year",
        "year_before",
        "year as year_after",
    )
    reject_counts = count_failures_per_key(rejects).toDF(*RECORD_KEY, "rejects")
    return gaps.join(reject_counts, list(RECORD_KEY), "left").fillna(0, "rejects")
