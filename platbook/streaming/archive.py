"""Streaming jobs that process records as they are appended to the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.operators.profiling import NAME_COLUMN, unpivot_columns
from platbook.records.cleaning import cast_records
from platbook.schema import AMOUNT_COLUMNS
from platbook.sources.tables import Tables
from platbook.sources.workspace import resolve_output_dir
from platbook.streaming.runner import BYTES_PER_BATCH, StreamRunner
from platbook.streaming.sinks import KeyedTable


def stream_running_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``running_profile``: statistics per amount column and tax year, reading each record only once."""
    output_root = resolve_output_dir(spark, output_dir)
    runner = StreamRunner(Tables(spark, data_dir), bytes_per_batch, poll_seconds)
    records = cast_records(runner.arrivals("record_archive"))
    statistics = (
        unpivot_columns(records, AMOUNT_COLUMNS, "double", ["year"])
        .groupBy("year", NAME_COLUMN)
        .agg(
            F.count("value").alias("count"),
            F.count_if(F.isnull("value")).alias("nulls"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )
    table = KeyedTable(spark, output_root, "running_profile", statistics.schema)
    runner.run(
        statistics.writeStream.outputMode("update").foreachBatch(table.upsert),
        table.path,
    )
    return table.read()
