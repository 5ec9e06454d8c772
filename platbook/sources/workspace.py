"""Shared directory for checkpoints and for the outputs of jobs run without an output directory."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from platbook.reporting import log
from platbook.sources.files import literally

SHARED_DIR_SETTING = "spark.checkpoint.dir"
# A checkpoint inherits Spark's size estimate, and every join multiplies two estimates. In a loop the digit count
# doubles each iteration, until planning takes minutes. Writing and rereading a table resets it to the actual size.
MAX_SIZE_ESTIMATE = 10**300


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="platbook-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out. It then gets a temporary folder, which is removed
    when the program ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_DIR_SETTING, None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir().name)
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    resolved_dir = str(
        output_dir or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
    ).rstrip("/")
    log.info("Outputs go to %s", resolved_dir)
    return resolved_dir


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared directory, so it is computed once and survives executor loss."""
    shared_dir = get_shared_dir(frame.sparkSession)
    if (
        frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < MAX_SIZE_ESTIMATE
    ):
        return frame.checkpoint()
    frame.write.parquet(table_path := f"{shared_dir}/table-{uuid.uuid4().hex}")
    return frame.sparkSession.read.schema(frame.schema).parquet(literally(table_path))


def materialize_bucketed(frame: DataFrame, join_key: str) -> DataFrame:
    """Write a DataFrame to the shared directory, bucketed so later joins on ``join_key`` do not shuffle it again."""
    spark = frame.sparkSession
    table_name = f"platbook_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        frame.repartition(num_buckets, join_key)
        .write.bucketBy(num_buckets, join_key)
        .sortBy(join_key)
    )
    writer.saveAsTable(
        table_name, "parquet", path=f"{get_shared_dir(spark)}/{table_name}"
    )
    # Spark stores the bucket spec only in its catalog. The resolved DataFrame retains it, so the entry can be dropped.
    bucketed_df = spark.table(table_name)
    spark.sql(f"drop table {table_name}")
    return bucketed_df
