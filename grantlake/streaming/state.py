"""Micro-batch state kept as Parquet tables.

Two layouts, both safe to replay: Structured Streaming re-runs an
unfinished micro-batch with the same batch id, and every write below is
keyed by that id, so the replay rewrites exactly what the failed attempt
may have left half-written.

* Snapshot tables: ``<root>/v=<batch>`` holds the whole table after a
  batch. A batch reads the newest committed snapshot older than itself.
* Delta tables: ``<root>/batch=<batch>`` holds only what a batch added.
  A batch reads the deltas of earlier batches.
* Appended tables: deltas hold the current rows of the keys that a batch
  changed, computed in Spark's own state store; the latest one per key counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from grantlake.operators.dedup import dedup_last, pick_by_order
from grantlake.session import few_listing_tasks, session_settings
from grantlake.sources.files import is_complete, list_names

#: Batches between two whole copies of a table that grows by appended rows.
COMPACT_EVERY = 20


def _versions(spark: SparkSession, root: str, prefix: str) -> list[int]:
    out = []
    for name in list_names(spark, root, dirs=True):
        if name.startswith(prefix):
            try:
                out.append(int(name[len(prefix):]))
            except ValueError:
                continue
    return sorted(out)


def snapshot_before(
    spark: SparkSession, root: str, batch_id: int, schema: str
) -> DataFrame:
    """The newest committed snapshot written by a batch before ``batch_id``,
    or an empty table."""
    done = [
        v for v in _versions(spark, root, "v=")
        if v < batch_id and is_complete(spark, f"{root}/v={v}")
    ]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/v={done[-1]}")


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/v={batch_id}")


def latest_snapshot(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return snapshot_before(spark, root, 1 << 62, schema)


def deltas_before(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """Union of the committed deltas of batches before ``batch_id``."""
    paths = [
        f"{root}/batch={b}"
        for b in _versions(spark, root, "batch=")
        if b < batch_id and is_complete(spark, f"{root}/batch={b}")
    ]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def write_delta(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def all_deltas(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return deltas_before(spark, root, 1 << 62, schema)


def append_newest(rows: DataFrame, root: str, batch_id: int, schema: str, key: str) -> None:
    """Add a batch's current rows to a table that :func:`newest_rows` reads.

    Every COMPACT_EVERY batches the table is also saved as a whole, so readers
    open few folders and a batch in between reads none of the table.
    """
    write_delta(rows, root, batch_id)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        write_snapshot(newest_rows(rows.sparkSession, root, schema, key, batch_id), root, batch_id)


def newest_rows(spark: SparkSession, root: str, schema: str, key: str, last: int = 1 << 62) -> DataFrame:
    """One row per key: the one that the latest batch up to ``last`` wrote for it."""
    whole = [v for v in _versions(spark, root, "v=") if v < last and is_complete(spark, f"{root}/v={v}")]
    base = whole[-1] if whole else -1
    later = [
        f"{root}/batch={b}"
        for b in _versions(spark, root, "batch=")
        if base < b <= last and is_complete(spark, f"{root}/batch={b}")
    ]
    table = snapshot_before(spark, root, base + 1, schema)
    if not later:
        return table
    added = spark.read.schema(f"{schema}, batch bigint").option("basePath", root).parquet(*later)
    rows = table.withColumn("batch", F.lit(-1).cast("long")).unionByName(added)
    return dedup_last(rows, [key], ["batch"]).select(*table.columns)


def upsert_by_position(
    previous: DataFrame, delta: DataFrame, keys: list[str], order: list[str], last: bool
) -> tuple[DataFrame, DataFrame]:
    """Merge ``delta`` into ``previous`` keeping, per key, the first (or
    last) row by ``order``. Only keys present in ``delta`` are recomputed.
    Returns the new table and the recomputed rows."""
    touched = delta.select(*keys).distinct()
    candidates = previous.join(touched, keys, "left_semi").unionByName(delta)
    payload = [c for c in previous.columns if c not in keys and c not in order]
    changed = pick_by_order(candidates, keys, order, payload=payload, last=last).select(
        *previous.columns
    )
    kept = previous.join(touched, keys, "left_anti")
    return kept.unionByName(changed), changed


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """How a stream keeps its state: on disk, in one part per core.

    Every part costs a commit in each micro-batch, and every task reports on all
    parts, so their number follows the cluster and not the setting for shuffles.
    Both settings stay with the checkpoint when the stream is started again.
    """
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def run_to_end(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a foreachBatch writer that processes all available files, then
    stops; progress is kept in ``checkpoint``."""
    # Files are listed while the stream runs, by the session that defined it.
    with few_listing_tasks(spark):
        # A stream copies the session's other settings when it starts.
        with session_settings(spark, _state_settings(spark)):
            q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


__all__ = [
    "all_deltas",
    "append_newest",
    "deltas_before",
    "latest_snapshot",
    "newest_rows",
    "run_to_end",
    "snapshot_before",
    "upsert_by_position",
    "write_delta",
    "write_snapshot",
]
