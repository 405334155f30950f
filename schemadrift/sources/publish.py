"""Ordered, resumable delivery of snapshot batches to the registry.

Batches must reach ``{base}/oracle/snapshots`` in batch_no order, one
request per batch, stopping at the first failure. Bodies are read from a
materialized batch table and sent from executors: the driver walks the
batch numbers in waves; each wave is one sorted partition sent by one task
(``mapInPandas``) that stops at its first failed request. The attempts come
back as delivery-log rows, which are written once to the log folder; the
driver only reads the wave's outcome (a few rows) to decide whether to go
on. A task re-run after a lost executor re-sends identical bodies.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemadrift.operators.deliveries import DELIVERIES_DDL
from schemadrift.session import ship_package
from schemadrift.sources import transport

SNAPSHOTS_PATH = "oracle/snapshots"
WAVE = 64
ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"


class PublishFailed(RuntimeError):
    """A batch was not accepted; earlier batches stay delivered."""


def _sender(base_url: str, run_id: int, timeout: float):
    url = transport.join(base_url, SNAPSHOTS_PATH)

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        failed = False
        for pdf in frames:
            for row in pdf.sort_values("batch_no").itertuples(index=False):
                if failed:
                    break
                sent_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                r = transport.post(url, row.body, timeout, name=f"{run_id}-{int(row.batch_no):09d}")
                out.append((run_id, int(row.batch_no), int(row.attempt), sent_at, r.status, int(row.n_snapshots)))
                failed = not r.ok
        yield pd.DataFrame(
            out, columns=["run_id", "batch_no", "attempt", "sent_at", "http_status", "n_snapshots"]
        ).astype({"run_id": "int64", "batch_no": "int64", "attempt": "int32", "http_status": "int32", "n_snapshots": "int32"})

    return send


@contextlib.contextmanager
def _one_body_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Hand the sender one row after another; a wave of large bodies does not fit its memory."""
    before = spark.conf.get(ROWS_AT_ONCE)
    spark.conf.set(ROWS_AT_ONCE, "1")
    try:
        yield
    finally:
        spark.conf.set(ROWS_AT_ONCE, before)


def publish(
    spark: SparkSession,
    batches_path: str,
    base_url: str,
    log_path: str,
    run_id: int,
    timeout: float = transport.DEFAULT_TIMEOUT,
    attempts: DataFrame | None = None,
    wave: int = WAVE,
) -> DataFrame:
    """Send the stored batches in batch_no order; return this call's delivery rows.

    ``batches_path`` holds (batch_no, n_snapshots, body) as Parquet.
    ``attempts`` (batch_no, attempt) numbers retried batches; default 1.
    Raises PublishFailed after logging the failed attempt.
    """
    batches = spark.read.parquet(batches_path).select("batch_no", "n_snapshots", "body")
    if attempts is not None:
        batches = batches.join(attempts, "batch_no", "left")
        batches = batches.withColumn("attempt", F.coalesce("attempt", F.lit(1)).cast("int"))
    else:
        batches = batches.withColumn("attempt", F.lit(1).cast("int"))
    numbers = batches.agg(F.min("batch_no"), F.max("batch_no")).first()
    lo, hi = numbers[0], numbers[1]
    if lo is None:
        return spark.createDataFrame([], DELIVERIES_DDL)
    ship_package(spark)
    send = _sender(base_url, run_id, timeout)
    # Every call logs into a folder of its own, so no attempt is overwritten.
    call_log = f"{log_path}/call={uuid.uuid4().hex}"
    start = lo
    while start <= hi:
        part = (
            batches.where((F.col("batch_no") >= start) & (F.col("batch_no") < start + wave))
            .repartition(1)
            .sortWithinPartitions("batch_no")
        )
        wave_log = f"{call_log}/wave={start}"
        with _one_body_at_a_time(spark):
            part.mapInPandas(send, DELIVERIES_DDL).write.mode("overwrite").parquet(wave_log)
        failures = spark.read.parquet(wave_log).where((F.col("http_status") < 200) | (F.col("http_status") > 299))
        bad = failures.select("batch_no", "http_status").first()
        if bad is not None:
            raise PublishFailed(f"batch {bad.batch_no} was answered with status {bad.http_status}")
        start += wave
    return spark.read.parquet(call_log).select(*[c.split()[0] for c in DELIVERIES_DDL.split(", ")])
