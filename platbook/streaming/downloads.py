"""Streaming jobs that process listing downloads as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.functions.keys import DEFAULT_SITE
from platbook.listing.exports import extract_export_keys
from platbook.listing.worklist import filter_valid_keys
from platbook.sources.tables import Tables
from platbook.sources.workspace import materialize_bucketed, resolve_output_dir
from platbook.streaming.runner import BYTES_PER_BATCH, StreamRunner
from platbook.streaming.sinks import KeyedTable


def stream_fetch_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    site: str = DEFAULT_SITE,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``fetch_queue``: one row for each URL in the downloads that has never been captured.

    Each row records how often the URL was listed and when it first appeared, so a crawler can prioritize. The page
    store is read once at startup, and each micro-batch shuffles only its own keys.
    """
    output_root = resolve_output_dir(spark, output_dir)
    runner = StreamRunner(Tables(spark, data_dir), bytes_per_batch, poll_seconds)
    keys = filter_valid_keys(
        extract_export_keys(runner.arrivals("listing_exports"), site=site)
    )
    listed_urls = keys.groupBy("url", "parcel", "year").agg(
        F.count("*").alias("times_listed"),
        F.min("exported_at").alias("first_listed_at"),
    )
    captured_urls = materialize_bucketed(
        runner.tables.captures().select("url").distinct(), "url"
    )
    queue = KeyedTable(spark, output_root, "fetch_queue", listed_urls.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        queue.upsert(batch_df.join(captured_urls, "url", "left_anti"), batch_id)

    is_resumed = bool(queue.changes.parts())
    runner.run(
        listed_urls.writeStream.outputMode("update").foreachBatch(write_batch),
        queue.path,
    )
    # URLs queued by an earlier run may have been fetched since.
    return (
        queue.read().join(captured_urls, "url", "left_anti")
        if is_resumed
        else queue.read()
    )
