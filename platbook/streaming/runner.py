"""Read input tables as streams and run streaming queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from platbook.session import default_settings
from platbook.sources.tables import Tables

BYTES_PER_BATCH = 256 << 30

# Without a watermark, state grows with the number of keys, so use RocksDB to keep it on disk instead of on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries until all available data is processed or, if ``poll_seconds`` is set, until stopped."""

    tables: Tables
    bytes_per_batch: int
    poll_seconds: int | None

    def arrivals(self, table: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return self.tables.stream(
            table, self.bytes_per_batch, endless=bool(self.poll_seconds)
        )

    def run(self, writer: DataStreamWriter, output_dir: str) -> None:
        """Run the query that writes to ``output_dir``, resuming from the checkpoint in a sibling directory."""
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        with default_settings(self.tables.spark, _ROCKSDB_STATE_SETTINGS):
            query = (
                writer.option("checkpointLocation", f"{output_dir}_checkpoint")
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
