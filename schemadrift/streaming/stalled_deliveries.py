"""Snapshot batches that the registry doesn't accept in time, as the delivery log grows.

A batch is stalled once the log has passed its deadline, a set time after the
first attempt, without an accepted attempt up to then. Nothing has to happen
to the batch itself: a timer for each batch runs on the log's own time, which
is the latest attempt seen of any run.

Rows may come late, in any order and repeatedly. Spark leaves out rows that are
older than the time its timers run on, so the attempts carry no such time. Each
is given twice, once as it is and once for its time alone, and the second kind
ends where the time is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from schemadrift.operators.deliveries import DELIVERIES_DDL, delivered
from schemadrift.session import ship_package

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
REPORT_DDL = "run_id bigint, batch_no bigint, stalled boolean, first_sent bigint, n_attempts bigint, accepted bigint"


class StalledBatches(StatefulProcessor):
    """Reports a batch when its deadline passes, and again whenever late rows change the report.

    Times are microseconds. The state of a batch is its first and its first
    accepted attempt, what was last reported, and the attempts before the
    deadline; later ones can't count any more, as a deadline only moves back.
    """

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.batch = handle.getValueState("batch", "first bigint, accepted bigint, reported_attempts bigint, reported_accepted bigint, reported_first bigint")
        self.attempts = handle.getMapState("attempts", "attempt int", "sent bigint")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = self.batch.get() if self.batch.exists() else (None,) * 5
        first, accepted, *reported = known
        for row in rows:
            first = row.sent if first is None else min(first, row.sent)
            if row.accepted:
                accepted = row.sent if accepted is None else min(accepted, row.sent)
            # Copies of an attempt are equal, and the earliest counts if they aren't.
            if not self.attempts.containsKey((row.attempt,)) or self.attempts.getValue((row.attempt,))[0] > row.sent:
                self.attempts.updateValue((row.attempt,), (row.sent,))
        if known[0] is not None and first < known[0]:
            self.handle.deleteTimer(known[0] + self.limit + 1)
        yield from self._report(key, first, accepted, reported, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        first, accepted, *reported = self.batch.get()
        yield from self._report(key, first, accepted, reported, timerValues)

    def _report(self, key, first, accepted, reported, timerValues) -> Iterator[Row]:
        deadline = first + self.limit
        for attempt, sent in list(self.attempts.iterator()):
            if sent[0] > deadline:
                self.attempts.removeKey(attempt)
        now = [None, None, None]
        if timerValues.getCurrentWatermarkInMs() <= deadline:
            self.handle.registerTimer(deadline + 1)  # a timer ends as soon as the clock shows its time
        elif accepted is None or accepted > deadline:
            now = [sum(1 for _ in self.attempts.keys()), accepted, first]
        if now != reported:
            yield Row(run_id=key[0], batch_no=key[1], stalled=now[0] is not None, first_sent=first, n_attempts=now[0], accepted=accepted)
        self.batch.update((first, accepted, *now))


def read_deliveries_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivery log arriving as Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(DELIVERIES_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stalled_reports(deliveries: DataFrame, seconds: int = 60) -> DataFrame:
    """A stream of reports on batches: stalled, changed or, with ``stalled`` false, withdrawn."""
    ship_package(deliveries.sparkSession)
    sent = F.unix_micros("sent_at")
    rows = deliveries.select("run_id", "batch_no", "attempt", sent.alias("sent"), delivered().alias("accepted"))
    # Spark's timers count milliseconds; on this clock one is a microsecond of the log.
    time = F.timestamp_micros(F.col("sent") * 1000)
    clock = F.explode(F.array(F.lit(None).cast("timestamp"), time)).alias("clock")
    attempts = rows.select("*", clock).withWatermark("clock", "0 seconds").where("clock is null")
    return attempts.groupBy("run_id", "batch_no").transformWithState(StalledBatches(seconds * 1_000_000), REPORT_DDL, "Update", "EventTime")


def start_stalled_stream(deliveries: DataFrame, out_dir: str, checkpoint: str, seconds: int = 60, available_now: bool = True) -> StreamingQuery:
    """Write the reports to ``out_dir`` as the log grows; a stream started again goes on where it stopped.

    A micro-batch that runs again replaces its own reports.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    conf = deliveries.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)  # timers need it; a query keeps the settings it starts with
    try:
        writer = stalled_reports(deliveries, seconds).writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    finally:
        conf.set(STATE_STORE, before)


def stalled_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The batches that are stalled by the latest reports."""
    log = spark.read.schema(f"{REPORT_DDL}, batch_id bigint").parquet(out_dir)
    latest = log.groupBy("run_id", "batch_no").agg(F.max_by(F.struct("stalled", "first_sent", "n_attempts", "accepted"), "batch_id").alias("r"))
    return latest.where("r.stalled").select(
        "run_id", "batch_no", F.timestamp_micros("r.first_sent").alias("first_sent_at"), "r.n_attempts", F.timestamp_micros("r.accepted").alias("accepted_at")
    )
