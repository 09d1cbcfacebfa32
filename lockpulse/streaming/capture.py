"""Continuous ingestion of the click and battery-check capture streams.

Design:

* The capture is read as a file stream with the capture's explicit schema, in file order. A micro-batch takes files up
  to a size, not one file: each batch looks up the whole send log or the campaigns and users, so a backlog of many small
  files would otherwise read those tables once for every file.
* Copies of a request (same request_id) are removed by Structured
  Streaming's deduplication state with no watermark, so a copy that arrives
  in a much later micro-batch is still recognised and no late row is ever
  dropped. Exact deduplication over all time needs every request id in the
  state store; on a cluster configure the RocksDB state store provider so
  that state lives on local disk and is checkpointed incrementally.
* Each micro-batch is a run of its own in the warehouse. A batch that is replayed, after a crash between writing and
  committing, finds its run there and writes nothing twice; rejected requests are written first, so a run of accepted
  rows is a batch's last write.
* Live totals per campaign are a further stream, over the rows that all capture streams have stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lockpulse.operators import attribution, clicks
from lockpulse.sources.schemas import TABLES
from lockpulse.sources.warehouse import Warehouse

def totals_schema(count_col: str, unique_col: str) -> T.StructType:
    """Columns of a table of live totals."""
    return T.StructType([T.StructField("campaign_id", T.StringType()), T.StructField(count_col, T.LongType()), T.StructField(unique_col, T.LongType())])


#: Runs written by capture streams start with this.
STREAM = "stream-"
#: Capture files that one micro-batch takes, by their size together.
BATCH_BYTES = 1 << 30
#: Partitions of a new stream's state, unless the session has fewer shuffle partitions. Every batch writes a file for each,
#: however few rows it has, and as the size of a batch is bounded, more of them would not make its tasks much smaller.
STATE_PARTITIONS = 32


def read_capture(
    spark: SparkSession, folder: str, table: str, file_glob: str | None = None, files_per_batch: int | None = None, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """Capture files under ``folder`` as a stream.

    A micro-batch takes the oldest files that are waiting, at least one, up to ``bytes_per_batch`` in all, or else
    ``files_per_batch`` of them if that is given.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(TABLES[table]).option(*limit)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def _start(writer: DataStreamWriter, spark: SparkSession, trigger: dict | None, state_partitions: int) -> StreamingQuery:
    """Start a stream; a new one keeps the number of shuffle partitions that its session has now for its state."""
    partitions = "spark.sql.shuffle.partitions"
    before = spark.conf.get(partitions)
    spark.conf.set(partitions, str(min(int(before), state_partitions)))
    try:
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(partitions, before)


def start_totals_stream(
    warehouse: Warehouse, stored: str, name: str, count_col: str, unique_col: str, checkpoint: str, trigger: dict | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Keep the table ``name`` up to date with each campaign's rows and distinct users among what streams have ``stored``.

    It reads the rows that capture streams add, however many there are, each row once. The pairs of campaign and user
    seen so far stay in Spark's state store, so no batch reads earlier rows again. After users have been erased,
    parts of the table are written anew: start again with a new checkpoint then.
    """
    schema = T.StructType([*TABLES[stored].fields, T.StructField("run", T.StringType())])
    rows = warehouse.spark.readStream.schema(schema).parquet(warehouse.folder(stored))
    named = rows.where(F.col("run").startswith(STREAM) & F.col("campaign_id").isNotNull()).select("campaign_id", "user_id")
    count = lambda n: F.lit(n).cast("bigint")
    every = named.select("campaign_id", count(1).alias(count_col), count(0).alias(unique_col))
    first = named.where("user_id is not null").dropDuplicates(["campaign_id", "user_id"]).select("campaign_id", count(0).alias(count_col), count(1).alias(unique_col))
    totals = every.unionByName(first).groupBy("campaign_id").agg(F.sum(count_col).alias(count_col), F.sum(unique_col).alias(unique_col))

    def publish(now: DataFrame, batch_id: int) -> None:
        warehouse.append(name, now, "totals", totals_schema(count_col, unique_col))

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _start(writer, warehouse.spark, trigger, state_partitions)


def live_counts(warehouse: Warehouse, name: str, count_col: str, unique_col: str) -> DataFrame:
    """The totals published last; empty before the first batch."""
    return warehouse.read(name, totals_schema(count_col, unique_col))


def _batch_run(checkpoint: str, batch_id: int) -> str:
    """Run of one micro-batch; streams with other checkpoints may write to the same warehouse."""
    return f"{STREAM}{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}-{batch_id:012d}"


@contextmanager
def _stored(batch: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Keep a micro-batch's rows for the time of its writes, which Spark plans as it does other jobs of ``spark``.

    A stream's own session has adaptive execution off, as state needs a fixed number of partitions, and few of these. The
    lookups and writes of a batch keep no state, but read whole tables; with the settings of ``spark`` their tasks fit the rows.
    """
    adaptive, partitions = "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions"
    conf = batch.sparkSession.conf
    before = {name: conf.get(name) for name in (adaptive, partitions)}
    batch = batch.persist()
    try:
        batch.count()  # a replayed batch may have nothing left to write, but its state must be committed
        for name in (adaptive, partitions):
            conf.set(name, spark.conf.get(name))
        yield batch
    finally:
        for name, value in before.items():
            conf.set(name, value)
        batch.unpersist()


def start_click_stream(
    capture: DataFrame, warehouse: Warehouse, checkpoint: str, trigger: dict | None = None, state_partitions: int = STATE_PARTITIONS
) -> StreamingQuery:
    """Ingest click captures continuously into the warehouse, rejected requests apart."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with _stored(batch, warehouse.spark) as batch:
            run = _batch_run(checkpoint, batch_id)
            if not warehouse.has_run("notification_clicks", run):
                checked = clicks.check_clicks(batch, warehouse.read("notification_campaigns"), warehouse.read("users")).persist()
                try:
                    accepted, rejected = clicks.split_clicks(checked)
                    warehouse.append("click_quarantine", rejected, run)
                    warehouse.append("notification_clicks", accepted, run)
                finally:
                    checked.unpersist()

    deduped = capture.dropDuplicates(["request_id"])
    writer = deduped.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _start(writer, warehouse.spark, trigger, state_partitions)


def start_check_stream(
    capture: DataFrame, warehouse: Warehouse, checkpoint: str, trigger: dict | None = None, state_partitions: int = STATE_PARTITIONS
) -> StreamingQuery:
    """Attribute check captures continuously against the send log as it stands at each batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with _stored(batch, warehouse.spark) as batch:
            run = _batch_run(checkpoint, batch_id)
            if not warehouse.has_run("battery_check_actions", run):
                validated = attribution.read_checks(batch)
                actions, rejects = attribution.attribute(validated, warehouse.read("notification_logs"))
                warehouse.append("check_quarantine", rejects, run)
                warehouse.append("battery_check_actions", actions, run)

    deduped = capture.dropDuplicates(["request_id"])
    writer = deduped.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _start(writer, warehouse.spark, trigger, state_partitions)


def _run(spark: SparkSession, root: str, table: str, label: str, starter) -> Warehouse:
    warehouse = Warehouse.for_run(spark, root, label)
    if warehouse.source_is_folder(table):
        capture = read_capture(spark, f"{root.rstrip('/')}/{table}.parquet", table)
    else:
        capture = read_capture(spark, root, table, f"{table}.parquet")
    query = starter(capture, warehouse, f"{warehouse.target}/_checkpoints/{label}")
    query.awaitTermination()
    return warehouse


def stream_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Stream the click capture in ``root`` to completion; return the clicks the stream wrote."""
    warehouse = _run(spark, root, "click_requests", "stream-clicks", start_click_stream)
    return warehouse.read_appended("notification_clicks", "stream-")


def stream_checks(spark: SparkSession, root: str) -> DataFrame:
    """Stream the check capture in ``root`` to completion; return the actions the stream wrote."""
    warehouse = _run(spark, root, "check_requests", "stream-checks", start_check_stream)
    return warehouse.read_appended("battery_check_actions", "stream-")


def _totals(warehouse: Warehouse, *table: str) -> DataFrame:
    start_totals_stream(warehouse, *table, f"{warehouse.target}/_checkpoints/totals").awaitTermination()
    return live_counts(warehouse, *table[1:])


def live_click_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the click capture to completion; return the totals per campaign published last."""
    warehouse = _run(spark, root, "click_requests", "live-clicks", start_click_stream)
    return _totals(warehouse, "notification_clicks", "live_click_counts", "clicks", "unique_clickers")


def live_check_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the check capture to completion; return the totals per campaign published last."""
    warehouse = _run(spark, root, "check_requests", "live-checks", start_check_stream)
    return _totals(warehouse, "battery_check_actions", "live_check_counts", "checks", "unique_checkers")
