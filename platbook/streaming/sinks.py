"""Idempotent sinks: replaying a micro-batch leaves the output unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platbook.operators.ordering import get_latest_per_key
from platbook.pages.captures import CAPTURE_ORDER
from platbook.sources.outputs import Output

BATCHES_PER_COMPACTION = 16

# Maps each streaming output table to its key columns and the ordering columns that pick the latest row per key.
# Running counts work as ordering columns because they never decrease.
KEYED_TABLES = {
    "latest_records": (("url",), CAPTURE_ORDER),
    "verdicts": (("url",), CAPTURE_ORDER),
    "hourly_outcomes": (("hour_start",), ("captures",)),
    "fetch_queue": (("url",), ("times_listed",)),
    "running_profile": (("year", "column_name"), ("count", "nulls")),
}


def write_micro_batch(output: Output, batch: DataFrame, batch_id: int) -> None:
    """Write a micro-batch as output part ``batch_id``, unless a previous attempt already wrote it."""
    if batch_id in output.parts():
        # A stateful query commits its state only when the batch is evaluated, so run it against the noop sink.
        batch.write.format("noop").mode("append").save()
    else:
        output.write(batch, batch_id)


class KeyedTable:
    """A merge-on-read table from ``KEYED_TABLES``, stored in its stream's output folder.

    Each micro-batch appends only its own rows, and reads deduplicate to the latest row per key. Periodic compaction
    persists that result, so neither writes nor reads have to scan the table's full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType | None = None,
    ):
        self.path = f"{folder}/{name}"
        self.keys, self.order = KEYED_TABLES[name]
        self.changes = Output(spark, f"{self.path}/changes", schema)
        self.compacted = Output(spark, f"{self.path}/compacted", schema)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, which must contain at most one row per key."""
        write_micro_batch(self.changes, batch, batch_id)
        if len(self._folders()) > BATCHES_PER_COMPACTION:
            self.compacted.write(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last written micro-batch."""
        folders = self._folders()
        df = self.changes.read_folders(folders)
        return get_latest_per_key(df, self.keys, self.order) if len(folders) > 1 else df

    def _folders(self) -> list[str]:
        compacted = self.compacted.parts()
        last_compacted_id = max(compacted, default=-1)
        uncompacted = [
            folder
            for batch_id, folder in self.changes.parts().items()
            if batch_id > last_compacted_id
        ]
        return (
            [compacted[last_compacted_id], *uncompacted] if compacted else uncompacted
        )
