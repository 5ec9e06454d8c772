"""Streaming jobs that process captures as a crawler writes them to the page store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.functions.keys import DEFAULT_SITE
from platbook.functions.numbers import safe_divide
from platbook.listing.worklist import DEFAULT_TOWNSHIPS, build_township_worklist
from platbook.pages.captures import CAPTURE_ORDER, get_latest_per_url, prefilter_by_url
from platbook.pages.fields import RECORD_PANELS, read_record
from platbook.pages.outcomes import (
    extract_capture_outcomes,
    get_record_columns,
    select_records,
    select_rejects,
)
from platbook.pages.panels import with_panels
from platbook.sources.files import literally
from platbook.sources.outputs import Output
from platbook.sources.tables import Tables
from platbook.sources.workspace import materialize_bucketed, resolve_output_dir
from platbook.streaming import progress
from platbook.streaming.runner import BYTES_PER_BATCH, StreamRunner
from platbook.streaming.sinks import KeyedTable, write_micro_batch


def stream_parcel_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Parse each incoming capture, taking its key from the URL, and append the resulting record or reject.

    Older and redelivered captures are all retained. The ``outcomes`` table is partitioned by ``outcome``, so records
    and rejects can be read separately but are committed together, exactly once.
    """
    table_path = f"{resolve_output_dir(spark, output_dir)}/outcomes"
    runner = StreamRunner(Tables(spark, data_dir), bytes_per_batch, poll_seconds)
    pages = runner.arrivals("parcel_pages").select("capture_id", "url", "html")
    outcomes = (
        extract_capture_outcomes(pages)
        .select(
            "capture_id",
            F.col("year").alias("year_text"),
            "error",
            *get_record_columns(),
        )
        .withColumn("outcome", F.expr("if(error is null, 'record', 'reject')"))
    )
    writer = (
        outcomes.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", table_path)
    )
    runner.run(writer, table_path)
    return (
        spark.read.schema(outcomes.schema)
        .parquet(literally(table_path))
        .drop("outcome")
    )


def stream_latest_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest parseable capture of each URL into ``latest_records``, regardless of arrival order.

    A rejected capture never overwrites a record. It is quarantined in ``rejected_captures`` with its error.
    """
    output_root = resolve_output_dir(spark, output_dir)
    runner = StreamRunner(Tables(spark, data_dir), bytes_per_batch, poll_seconds)
    capture_cols = ("url", "capture_id", "fetched_at")
    outcomes = extract_capture_outcomes(
        runner.arrivals("parcel_pages").select(*capture_cols, "html")
    )
    records_table = KeyedTable(
        spark,
        output_root,
        "latest_records",
        select_records(outcomes, *capture_cols).schema,
    )
    rejects_output = Output(spark, f"{output_root}/rejected_captures")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            write_micro_batch(
                rejects_output, select_rejects(batch_df, *capture_cols), batch_id
            )
            records_table.upsert(
                get_latest_per_url(select_records(batch_df, *capture_cols)), batch_id
            )
        finally:
            batch_df.unpersist()

    runner.run(outcomes.writeStream.foreachBatch(write_batch), records_table.path)
    return records_table.read()


def stream_hourly_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain crawl health metrics in ``hourly_outcomes``: captures, rejects and failed fetches per UTC hour.

    Each capture is counted once, in the hour it was fetched, even if it is redelivered or arrives late.
    """
    output_root = resolve_output_dir(spark, output_dir)
    runner = StreamRunner(Tables(spark, data_dir), bytes_per_batch, poll_seconds)
    # Streaming deduplication shuffles every row, so pre-deduplicate heavily repeated captures to limit skew.
    outcomes = extract_capture_outcomes(
        runner.arrivals("parcel_pages"), thin_by="capture_id"
    )
    statuses = outcomes.selectExpr(
        *CAPTURE_ORDER, "error is null as accepted", "http_status <=> 200 as answered"
    )
    hourly_counts = (
        statuses.dropDuplicates(["capture_id"])
        .groupBy(
            F.expr(
                "timestamp_seconds(floor(unix_seconds(fetched_at) / 3600) * 3600) as hour_start"
            )
        )
        .agg(
            F.count("*").alias("captures"),
            F.count_if("accepted").alias("accepted"),
            F.expr("count_if(not accepted) as rejected"),
            safe_divide(F.expr("count_if(not accepted)"), F.count("*")).alias(
                "reject_rate"
            ),
            F.expr("count_if(not answered) as failed_fetches"),
        )
    )
    table = KeyedTable(spark, output_root, "hourly_outcomes", hourly_counts.schema)
    runner.run(
        hourly_counts.writeStream.outputMode("update").foreachBatch(table.upsert),
        table.path,
    )
    return table.read()


def stream_worklist_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    townships: tuple[str, ...] = DEFAULT_TOWNSHIPS,
    site: str = DEFAULT_SITE,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Publish ``progress`` as pages arrive: counts of accepted, rejected and pending worklist rows per township.

    A row's status comes from the latest capture of its URL, so a newer capture can change it in either direction. Each
    worklist URL's status is kept in streaming state and in ``verdicts``; micro-batches apply only deltas to the totals.
    """
    output_root = resolve_output_dir(spark, output_dir)
    runner = StreamRunner(Tables(spark, data_dir), bytes_per_batch, poll_seconds)
    url_counts = materialize_bucketed(
        progress.count_rows_per_url(
            build_township_worklist(runner.tables.listing(), townships, site)
        ),
        "url",
    )

    pages = prefilter_by_url(runner.arrivals("parcel_pages"), url_counts).select(
        "url", *CAPTURE_ORDER, "html"
    )
    statuses = read_record(with_panels(pages, RECORD_PANELS, thin_by="url"))
    statuses = statuses.selectExpr("url", *CAPTURE_ORDER, "error is null as readable")
    status_table = KeyedTable(spark, output_root, "verdicts", statuses.schema)
    progress_output = Output(spark, f"{output_root}/progress")

    def get_current_totals() -> DataFrame:
        return (
            progress_output.read_newest()
            if progress_output.parts()
            else progress.initialize_totals(url_counts)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            status_table.upsert(batch_df.select(statuses.columns), batch_id)
            progress_output.write(
                progress.update_totals(
                    get_current_totals(), batch_df.join(url_counts, "url")
                ),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    status_updates = progress.track_verdict_updates(
        statuses.join(url_counts, "url", "left_semi")
    )
    runner.run(
        status_updates.writeStream.outputMode("update").foreachBatch(write_batch),
        progress_output.path,
    )
    return get_current_totals()
