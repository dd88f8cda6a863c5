"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripspark.session import UNSORTED_WRITE, settings
from tripspark.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files appearing under ``path`` (fixed schema)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_batch_partition(df: DataFrame, out: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch under ``batch_id=<id>``, replacing only that batch's earlier output."""
    with settings(df.sparkSession, UNSORTED_WRITE):
        (
            df.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", *(partition_by or []))
            .parquet(out)
        )


DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def start(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    disk_state: bool = False,
) -> StreamingQuery:
    """Start ``df`` into a ``foreachBatch`` sink with a checkpoint.

    ``available_now`` processes everything present and stops (batch-style
    runs and tests); otherwise the query keeps running on ``processing_time``.
    ``disk_state`` keeps the state of a new query in RocksDB on the executors'
    disks, with only the changes of each batch written to the checkpoint, for
    state that grows without end. A restarted query keeps the store it began with.
    """
    writer = df.writeStream.foreachBatch(sink).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    # A query copies the settings when it starts.
    with settings(df.sparkSession, DISK_STATE if disk_state else {}):
        return writer.start()


def latest_batch(spark: SparkSession, out: str) -> DataFrame:
    """Rows of the most recent batch of a snapshot-per-batch sink."""
    snapshots = spark.read.parquet(out)
    last = snapshots.agg(F.max("batch_id").alias("b"))
    return snapshots.join(F.broadcast(last), snapshots["batch_id"] == last["b"]).drop("b", "batch_id")
