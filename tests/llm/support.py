"""Helpers for building and checking small test DataFrames. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "draw",
    "size",
    "score",
    "kept",
    "text_hash",
    "bucket",
    "offset",
    "epoch",
    "rule",
    "a.b`c",
]


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' as `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS)
    )


def random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{int(5000 * rng.random() ** 2)}" for _ in range(count)]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
