"""Test that streaming output is independent of input order, micro-batch boundaries, restarts and replays."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from platbook.catalog import JOBS
from platbook.operators import bloom
from platbook.pages import captures
from platbook.schema import TABLE_SCHEMAS
from platbook.sources.outputs import Output
from platbook.statements import load_statement
from platbook.streaming import sinks
from platbook.streaming.captures import stream_hourly_outcomes, stream_parcel_outcomes
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plain_jobs import expected_rows
from tests.support.tables import add_file, read_rows, write_tables

STREAM_SOURCE_TABLES = {
    "stream_latest_records": "parcel_pages",
    "stream_hourly_outcomes": "parcel_pages",
    "stream_worklist_progress": "parcel_pages",
    "stream_fetch_queue": "listing_exports",
    "stream_running_profile": "record_archive",
}


def stage_input_batches(source_dir, staging_dir, table, num_batches):
    """Randomly split a table into batches, write the first, and return the data directory and remaining batches."""
    rows = read_rows(source_dir, table)
    random.Random(6).shuffle(rows)
    first_batch, *remaining_batches = (
        rows[start::num_batches] for start in range(num_batches)
    )
    static_tables = {
        name: read_rows(source_dir, name) for name in ("parcel_listing", "parcel_pages")
    }
    return (
        write_tables(staging_dir, **{**static_tables, table: first_batch}),
        remaining_batches,
    )


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_batch_replay_after_failure_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    data_dir, (second_batch, third_batch, fourth_batch) = stage_input_batches(
        awkward_dir, tmp_path, STREAM_SOURCE_TABLES[job], 4
    )
    options = {"output_dir": tmp_path / "out", "bytes_per_batch": 1}
    upsert = sinks.KeyedTable.upsert
    upserted_batch_ids = []

    def upsert_and_fail_once(table, batch, batch_id):
        upsert(table, batch, batch_id)
        upserted_batch_ids.append(batch_id)
        if upserted_batch_ids == [0, 1]:
            raise InterruptedError

    monkeypatch.setattr(sinks, "BATCHES_PER_COMPACTION", 2)
    monkeypatch.setattr(sinks.KeyedTable, "upsert", upsert_and_fail_once)
    add_file(tmp_path, STREAM_SOURCE_TABLES[job], second_batch)
    with pytest.raises(StreamingQueryException):
        JOBS[job](spark, data_dir, **options)
    add_file(tmp_path, STREAM_SOURCE_TABLES[job], third_batch)
    add_file(tmp_path, STREAM_SOURCE_TABLES[job], fourth_batch)
    result = JOBS[job](spark, data_dir, **options)

    assert upserted_batch_ids == [0, 1, 1, 2, 3]
    assert list(tmp_path.glob("out/*/compacted/000002-*/_SUCCESS"))
    if job == "stream_running_profile":
        assert_same_rows(
            result, run_sql(load_statement("running_profile"), awkward_dir)
        )
    else:
        assert_same_rows(result, expected_rows(job, awkward_dir))
    if job == "stream_latest_records":
        rejected = [
            row
            for row in expected_rows("stream_parcel_outcomes", awkward_dir)
            if row["error"]
        ]
        assert Output(
            spark, tmp_path / "out/rejected_captures"
        ).read_all().count() == len(rejected)
    if job == "stream_worklist_progress":
        assert list(Output(spark, tmp_path / "out/progress").parts()) == [0, 1, 2, 3]


@pytest.mark.parametrize(
    ("broadcast_urls", "filter_bytes"), [(0, 0), (0, 1 << 20), (1_000_000, 0)]
)
def test_worklist_progress_tracks_only_listed_urls_without_reading_prior_batches(
    spark, awkward_dir, tmp_path, monkeypatch, broadcast_urls, filter_bytes
):
    with monkeypatch.context() as patched:
        patched.setattr(captures, "BROADCAST_URLS", broadcast_urls)
        patched.setattr(bloom, "broadcast_limit", lambda spark: filter_bytes)
        patched.delattr(sinks.KeyedTable, "read")
        JOBS["stream_worklist_progress"](spark, awkward_dir, output_dir=tmp_path)
    listed_urls = {
        row["url"] for row in run_sql(load_statement("township_worklist"), awkward_dir)
    }
    latest = [
        (row["url"], row["capture_id"])
        for row in run_sql(load_statement("latest_captures"), awkward_dir)
    ]
    actual = (
        sinks.KeyedTable(spark, tmp_path, "verdicts")
        .read()
        .select("url", "capture_id")
        .collect()
    )
    assert sorted(actual) == sorted(
        row for row in latest if row[0] in listed_urls
    ) and len(actual) < len(latest)


def test_fetch_queue_does_not_rescan_parcel_pages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    upsert, input_files = sinks.KeyedTable.upsert, []
    monkeypatch.setattr(
        sinks.KeyedTable,
        "upsert",
        lambda *args: input_files.extend(args[1].inputFiles()) or upsert(*args),
    )
    JOBS["stream_fetch_queue"](spark, awkward_dir, output_dir=tmp_path)
    assert input_files and not any("parcel_pages" in file for file in input_files)


def test_outcomes_are_appended_exactly_once_across_restarts_and_filterable_by_type(
    spark, awkward_dir, tmp_path
):
    data_dir, remaining_batches = stage_input_batches(
        awkward_dir, tmp_path, "parcel_pages", 3
    )
    options = {"output_dir": tmp_path / "out", "bytes_per_batch": 1}
    stream_parcel_outcomes(spark, data_dir, **options)
    for batch in remaining_batches:
        add_file(tmp_path, "parcel_pages", batch)
    # A file moved into the source directory can have any modification time.
    os.utime(max(tmp_path.glob("parcel_pages.parquet/*")), (1000, 1000))
    expected = expected_rows("stream_parcel_outcomes", awkward_dir)
    for _ in range(2):
        assert_same_rows(stream_parcel_outcomes(spark, data_dir, **options), expected)
    rejected_df = (
        spark.read.parquet(str(tmp_path / "out/outcomes"))
        .filter("outcome = 'reject'")
        .drop("outcome")
    )
    assert_same_rows(rejected_df, [row for row in expected if row["error"]])


def test_polling_stream_ingests_new_files_while_running(spark, awkward_dir, tmp_path):
    data_dir, (second_batch,) = stage_input_batches(
        awkward_dir, tmp_path, "parcel_pages", 2
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_hourly_outcomes,
            spark,
            data_dir,
            output_dir=tmp_path / "out",
            poll_seconds=1,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_file(tmp_path, "parcel_pages", second_batch)
            query.processAllAvailable()
        finally:
            query.stop()
    actual = sinks.KeyedTable(spark, tmp_path / "out", "hourly_outcomes").read()
    assert_same_rows(actual, expected_rows("stream_hourly_outcomes", awkward_dir))


@pytest.mark.parametrize("job", [*STREAM_SOURCE_TABLES, "stream_parcel_outcomes"])
def test_stream_starts_with_empty_source_directory(spark, tmp_path, job):
    for name in TABLE_SCHEMAS:
        (tmp_path / f"{name}.parquet").mkdir()
    assert JOBS[job](spark, tmp_path).collect() == []
