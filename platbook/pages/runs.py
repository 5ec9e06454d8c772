"""Write the outcomes of an extraction run, in a single pass or in batches, and profile the outputs."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from platbook.operators.ordering import assign_batches
from platbook.operators.profiling import (
    count_text_values,
    describe,
    sum_value_counts,
    unpivot_text_cells,
)
from platbook.operators.sizing import checkpoint_and_measure
from platbook.pages.outcomes import (
    select_records,
    select_rejects,
    extract_worklist_outcomes,
)
from platbook.reporting import log
from platbook.schema import PAGE_FIELDS, RAW_RECORD_SCHEMA, REJECT_SCHEMA
from platbook.sources.outputs import CsvOutput, Output
from platbook.sources.workspace import checkpoint

MAX_CONCURRENT_WRITES = 8

_PLAN_SCHEMA = ", ".join(
    [
        REJECT_SCHEMA,
        *(f"{name} string" for name in PAGE_FIELDS),
        "slices int, batch_no int",
    ]
)
_VALUE_COUNTS_SCHEMA = "dataset string, column_name string, value string, n bigint"


def _write_parts_concurrently(parts: Sequence[tuple[Output, DataFrame, int]]) -> None:
    with_session = inheritable_thread_target(parts[0][0].spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(with_session(output.add), df, part_no)
            for output, df, part_no in parts
        ]
    for future in futures:
        future.result()


class RunOutputs:
    """The two CSV outputs that extraction appends to: ``records`` and ``rejects``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.records = CsvOutput(spark, f"{output_dir}/records", RAW_RECORD_SCHEMA)
        self.rejects = CsvOutput(spark, f"{output_dir}/rejects", REJECT_SCHEMA)

    def next_part(self) -> int:
        """Return the next part number unused by either output, so that a run's records and rejects can share it."""
        return max([0, *self.records.parts(), *self.rejects.parts()]) + 1

    def append(self, outcomes: DataFrame, part_no: int | None = None) -> DataFrame:
        """Append each outcome to ``records`` or ``rejects``. Return the outcomes, checkpointed to compute them once."""
        part_no = part_no or self.next_part()
        metrics = Observation()
        outcomes = checkpoint(
            outcomes.observe(
                metrics, F.count("*").alias("keys"), F.count("error").alias("rejects")
            )
        )
        self.save(outcomes, part_no)
        log.info(
            "Saved the outcomes of %(keys)d keys, %(rejects)d of them rejects.",
            metrics.get,
        )
        return outcomes

    def save(self, outcomes: DataFrame, part_no: int) -> None:
        """Write materialized outcomes to both outputs concurrently under the given part number."""
        _write_parts_concurrently(
            [
                (self.records, select_records(outcomes), part_no),
                (self.rejects, select_rejects(outcomes), part_no),
            ]
        )

    def profile(self, part_numbers: Sequence[int]) -> DataFrame:
        """Read back the given parts of both outputs and compute statistics for every column."""
        return describe(
            count_text_values(
                {
                    "records": self.records.read(part_numbers),
                    "rejects": self.rejects.read(part_numbers),
                }
            )
        )


class ResumableRun:
    """An extraction run over consecutive worklist batches (slices) that can resume after any interruption.

    The first invocation reads the pages in place and persists every key's outcome, partitioned by batch. This avoids
    shuffling or copying HTML, and a restart sees the same input even if the tables have changed. Each batch then
    appends its CSV parts. These are read back once and merged into the stored value counts, which are used to profile
    both outputs in full. A batch is complete once its profile is written, followed by value counts that include it.
    """

    def __init__(self, spark: SparkSession, output_dir: str, num_batches: int):
        self.spark, self.slices = spark, num_batches
        self.plan = Output(
            spark,
            f"{output_dir}/planned_outcomes",
            _PLAN_SCHEMA,
            partition_by=["batch_no"],
        )
        self.outputs = RunOutputs(spark, output_dir)
        self.value_counts = Output(
            spark, f"{output_dir}/value_counts", _VALUE_COUNTS_SCHEMA
        )
        self.profiles = Output(spark, f"{output_dir}/profiles")

    def run(self, worklist: DataFrame, pages: DataFrame) -> DataFrame:
        """Process the remaining batches in order and return the ``progress`` report."""
        planned_outcomes = self._plan(worklist, pages)
        update_profiles = inheritable_thread_target(self.spark)(self._catch_up)
        saved_batches = []
        profile_futures = []
        # Profiling only reads data that is already written, so it does not need to block later batches.
        with ThreadPoolExecutor(1) as pool:
            for batch_no in range(self._finished() + 1, self.slices + 1):
                self.outputs.save(
                    planned_outcomes.filter(f"batch_no = {batch_no}"), batch_no
                )
                saved_batches.append(batch_no)
                profile_futures.append(
                    pool.submit(lambda: update_profiles(saved_batches[-1]))
                )
        for future in profile_futures:
            future.result()
        return self.progress()

    def progress(self) -> DataFrame:
        """Return one row per completed batch, with per-batch and cumulative row counts."""
        # ``year`` is never null in records, nor ``error`` in rejects, so their profile counts equal the row counts.
        totals = (
            self.profiles.read_all()
            .groupBy("batch_no")
            .agg(
                F.expr(
                    "max(count) filter (where dataset = 'records' and column_name = 'year') as records_so_far"
                ),
                F.expr(
                    "max(count) filter (where column_name = 'error') as rejects_so_far"
                ),
                F.expr("max(top) filter (where column_name = 'error') as top_error"),
            )
        )
        previous_totals = totals.selectExpr(
            "batch_no + 1 as batch_no",
            "records_so_far as records",
            "rejects_so_far as rejects",
        )
        accepted = "records_so_far - zeroifnull(records)"
        rejected = "rejects_so_far - zeroifnull(rejects)"
        count_exprs = (
            f"{accepted} + {rejected} as processed",
            f"{accepted} as accepted",
            f"{rejected} as rejected",
        )
        return totals.join(previous_totals, "batch_no", "left").selectExpr(
            "batch_no", *count_exprs, *totals.columns[1:]
        )

    def _finished(self) -> int:
        return max(self.value_counts.parts(), default=0)

    def _catch_up(self, last_saved: int) -> None:
        """Write a cumulative profile for each batch through ``last_saved``, computing pending batches together."""
        last_completed = self._finished()
        if last_saved <= last_completed:
            return
        pending = range(last_completed + 1, last_saved + 1)
        parts = {
            name: getattr(self.outputs, name).read_numbered(pending, "part")
            for name in ("records", "rejects")
        }
        cells = unpivot_text_cells(parts, ["part"]).unionByName(
            self.value_counts.read([last_completed]), allowMissingColumns=True
        )
        cumulative_cells = cells.withColumn(
            "batch_no",
            F.expr(f"explode(sequence(coalesce(part, {pending[0]}), {last_saved}))"),
        )
        counts = checkpoint_and_measure(
            sum_value_counts(cumulative_cells, ["batch_no"])
        )

        profiles = checkpoint(describe(counts, ["batch_no"]).coalesce(1))
        _write_parts_concurrently(
            [
                (self.profiles, profiles.filter(f"batch_no = {batch_no}"), batch_no)
                for batch_no in pending
            ]
        )
        self.value_counts.add(
            counts.frame.filter(f"batch_no = {last_saved}").drop("batch_no"), last_saved
        )
        log.info("Finished %d of %d slices.", last_saved, self.slices)

    def _plan(self, worklist: DataFrame, pages: DataFrame) -> DataFrame:
        if not self.plan.parts():
            if self.outputs.next_part() > 1:
                raise ValueError(
                    f"A sliced run needs empty outputs, and {self.outputs.records.path} is in use."
                )
            batched = assign_batches(
                worklist.select("line_no", "parcel", "year", "url"),
                ["line_no"],
                self.slices,
            )
            outcomes = extract_worklist_outcomes(batched, pages).withColumn(
                "slices", F.lit(self.slices)
            )
            self.plan.add(outcomes.drop("url", "line_no", "key_pos"))
        elif (
            not self.plan.read_newest().filter(F.col("slices") != self.slices).isEmpty()
        ):
            raise ValueError(
                f"The run planned in {self.plan.path} does not have {self.slices} slices."
            )
        return self.plan.read_newest()
