"""Start streams that keep their state on disk, where it can outgrow the memory of the executors."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
# Both sides of a join share one store per partition (format 3).  Every commit moves what a batch wrote from
# memory to files, so only the partitions that are being worked on take memory.
STATE_ON_DISK = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "false",
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
}


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter, path: str) -> StreamingQuery:
    """Start a stream into ``path``; one that has a checkpoint goes on with the kind of store that it began with."""
    # a query keeps the settings it was started with, so the session's own are put back at once
    before = {k: spark.conf.get(k, None) for k in STATE_ON_DISK}
    for k, v in STATE_ON_DISK.items():
        spark.conf.set(k, v)
    try:
        return writer.start(path)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
