"""Exact summary statistics for every column of a table, computed in a single scan.

Columns are unpivoted and pre-aggregated into value counts before the shuffle. All statistics are derived from
those counts, so a value that dominates a column does not cause skew.
"""

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.functions.numbers import is_numeral, parse_integer, parse_numeral, total
from platbook.functions.text import null_if_missing
from platbook.operators.columns import constant, quoted
from platbook.operators.quantiles import numeric_summary, binned_summary
from platbook.operators.sizing import SizedFrame, checkpoint_and_measure
from platbook.sources.workspace import checkpoint

NAME_COLUMN = "column_name"


def unpivot_columns(
    frame: DataFrame,
    columns: Sequence[str],
    value_type: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to long format: the grouping columns, ``column_name`` and ``value``."""
    typed = frame.selectExpr(
        *group_cols,
        *(
            f"cast({quoted(name)} as {value_type}) as {quoted(name)}"
            for name in columns
        ),
    )
    return typed.unpivot(list(group_cols), None, NAME_COLUMN, "value")


def build_column_names_df(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Build one row per column name, so that columns of empty tables can still be reported."""
    return spark.range(1, numPartitions=1).select(
        F.explode(constant(list(columns), "array<string>")).alias(NAME_COLUMN)
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by the smallest value."""
    return F.expr(
        f"min(if(`{value_col}` is null, null, struct(-`{count_col}`, `{value_col}`))).`{value_col}`"
    )


def _categorical_statistics() -> list[Column]:
    return [
        F.expr("coalesce(sum(if(value is null, null, n)), 0) as count"),
        F.expr("count(value) as unique"),
        most_frequent("value", "n").alias("top"),
        F.expr("max(if(value is null, null, n)) as freq"),
    ]


def profile_numeric(
    frame: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of numeric columns per group."""
    numbers = checkpoint(
        frame.select(
            *group_cols, *(F.col(quoted(name)).cast("double") for name in columns)
        )
    )
    return binned_summary(
        unpivot_columns(numbers, columns, "double", group_cols),
        [*group_cols, NAME_COLUMN],
    )


def profile_categorical(
    frame: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    identifier: str | None = None,
) -> DataFrame:
    """Compute the count, distinct count, mode and mode frequency of string columns per group.

    ``identifier`` optionally names a column that is unique within each group, so it can be counted without
    deduplication. For its digit-only values, only the count and minimum for each length are shuffled.
    """
    # Spark needs a sort-based aggregate for the minimum of a string, but not of a number.
    is_numeric_id = (F.col(NAME_COLUMN) == identifier) & F.col("value").rlike(
        r"\A[0-9]{1,18}\z"
    )
    numeric_id = F.when(is_numeric_id, F.col("value").cast("bigint"))
    cells = unpivot_columns(frame, columns, "string", group_cols).withColumn(
        "_number", numeric_id
    )
    # Digit strings of equal length sort in numeric order. Group them under an all-zero placeholder of that length.
    grouped = cells.groupBy(
        NAME_COLUMN,
        *group_cols,
        F.expr("if(_number is null, value, repeat('0', length(value))) as value"),
    )
    counts = grouped.agg(
        F.count("*").alias("n"), F.min("_number").alias("_smallest")
    ).withColumns(
        {
            "value": F.expr(
                "if(_smallest is null, value, lpad(_smallest, length(value), '0'))"
            ),
            "n": F.expr("if(_smallest is null, n, 1)"),
            "_others": F.expr("if(_smallest is null, 0, n - 1)"),
        }
    )
    summary = counts.groupBy(*group_cols, NAME_COLUMN).agg(
        *_categorical_statistics(), F.sum("_others").alias("_others")
    )
    return summary.withColumns(
        {name: F.col(name) + F.col("_others") for name in ("count", "unique")}
    ).drop("_others")


def unpivot_text_cells(
    datasets: dict[str, DataFrame], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot datasets to one row per cell (``n`` = 1), plus a placeholder (``n`` = 0) per column in case it is empty."""
    unpivoted_frames = []
    for name, frame in datasets.items():
        columns = [column for column in frame.columns if column not in group_cols]
        placeholders = build_column_names_df(frame.sparkSession, columns).selectExpr(
            NAME_COLUMN, "0 as n"
        )
        cells = unpivot_columns(frame, columns, "string", group_cols).selectExpr(
            "*", "1 as n"
        )
        unpivoted_frames.append(
            cells.unionByName(placeholders, allowMissingColumns=True).withColumn(
                "dataset", F.lit(name)
            )
        )
    return reduce(lambda left, right: left.union(right), unpivoted_frames)


def sum_value_counts(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum counts by dataset, column and value, then replace empty strings and missing-value markers with null."""
    counts = cells.groupBy(*group_cols, "dataset", NAME_COLUMN, "value").agg(
        F.sum("n").alias("n")
    )
    return counts.withColumn("value", _value_or_null())


@cache
def _value_or_null() -> Column:
    return null_if_missing(F.col("value"))


def count_text_values(datasets: dict[str, DataFrame]) -> SizedFrame:
    """Compute string value counts per dataset and column, as input for ``describe`` and ``infer_types``."""
    return checkpoint_and_measure(sum_value_counts(unpivot_text_cells(datasets)))


def describe(counts: SizedFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row of statistics per column: numeric if all its values are numeric, otherwise categorical."""
    keys = [*group_cols, "dataset", NAME_COLUMN]
    is_numeric = F.coalesce(F.bool_and(is_numeral("value")), F.lit(False)).alias(
        "numeric"
    )
    # One row per column, so it is safe to broadcast.
    column_stats = checkpoint_and_measure(
        counts.frame.groupBy(*keys).agg(*_categorical_statistics(), is_numeric)
    ).frame
    numeric_counts = counts.frame.join(
        F.broadcast(column_stats.where("numeric").select(*keys)), keys, "left_semi"
    )
    numeric_stats = numeric_summary(
        counts._replace(
            frame=numeric_counts.withColumn("value", parse_numeral("value"))
        ),
        keys,
    )
    categorical_exprs = (
        f"if(numeric, null, {name}) as {name}" for name in ("unique", "top", "freq")
    )
    return column_stats.selectExpr(*keys, "count", *categorical_exprs).join(
        F.broadcast(numeric_stats.drop("count")), keys, "left"
    )


def infer_types(counts: SizedFrame) -> DataFrame:
    """Infer column types from value counts. See ``infer_column_types``."""
    return infer_column_types(counts.frame, ["dataset", NAME_COLUMN]).drop("rows")


def infer_column_types(cells: DataFrame, column_keys: Sequence[str]) -> DataFrame:
    """Infer each column's narrowest type (``bigint``, ``double``, ``string``) and count missing and non-numeric values.

    An integer column with missing values is inferred as ``double``, as it would be in pandas.
    """
    is_missing = F.isnull("value")
    column_stats = cells.groupBy(*column_keys).agg(
        F.sum("n").alias("rows"),
        total(F.when(is_missing, F.col("n"))).alias("missing"),
        total(F.when(~is_numeral("value"), F.col("n"))).alias("non_numeric"),
        total(F.when(parse_integer("value").isNotNull(), F.col("n"))).alias("integers"),
    )
    inferred_type = (
        F.when(F.expr("non_numeric > 0 or rows = 0"), "string")
        .when(F.expr("integers = rows"), "bigint")
        .otherwise("double")
    )
    return column_stats.select(
        *column_keys,
        inferred_type.alias("inferred_type"),
        "rows",
        "missing",
        "non_numeric",
    )


def describe_table(frame: DataFrame) -> DataFrame:
    """Run ``describe`` on a single table."""
    return describe(count_text_values({"table": frame})).drop("dataset")
