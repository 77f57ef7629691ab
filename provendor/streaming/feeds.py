"""Helpers for reading Parquet tables as streams and running streaming queries that write to tables."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from provendor.session import with_settings
from provendor.sources import files
from provendor.sources.schemas import TableSpec

# Without a watermark, state grows with the data. Keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    ``files_per_batch`` limits the size of a micro-batch. If ``every`` is set, e.g. to "1 minute", the query polls for
    new files until it is stopped. Otherwise it terminates after processing the available files.
    """

    files_per_batch: int = 1000
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_feed(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read a Parquet table as a stream with its declared schema, oldest files first."""
    if not files.exists(spark, f"{data_dir}/{spec.name}.parquet"):
        raise FileNotFoundError(f"Missing in {data_dir}: {spec.name}.parquet")
    # Use a glob so that the path can be either a single file or a directory.
    path_glob = f"{data_dir}/{{{spec.name}.parquet}}"
    return (
        spark.readStream.schema(spec.ddl)
        .option("maxFilesPerTrigger", trigger.files_per_batch)
        .parquet(path_glob)
    )


def run_stream(
    df: DataFrame,
    checkpoint_dir: str,
    on_batch: Callable[[DataFrame, int], None],
    trigger: TriggerConfig,
) -> None:
    """Call ``on_batch`` for each micro-batch of new or updated rows. The last batch may be replayed on restart."""
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(on_batch)
    )
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    # The query copies the session config on start, so the overrides are only needed for this call.
    with _settings_lock, with_settings(df.sparkSession, _STATE_STORE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
