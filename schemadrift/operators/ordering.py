"""Exact positional numbering without moving all rows into one task.

A global ``row_number()`` over an unpartitioned window sends every row to a
single task. Instead rows are cut into ordered buckets (a coarse, monotone
function of the sort key), each bucket is numbered locally, and a running
total of the bucket sizes is added. Only the per-bucket counts, one small
row per bucket, pass through the unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemadrift.session import ensure_checkpoint_dir


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    bucket: Column,
    out: str = "row_no",
    partition: Sequence[str] = (),
    materialize: bool = False,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order`` order.

    ``order`` must be unique within ``partition``; ``bucket`` must never
    decrease along ``order`` (for example ``page_no div 1024`` when the
    order starts with page_no). Positions restart for every ``partition``
    value.

    With ``materialize`` the input is first checkpointed to the shared
    folder. Numbering reads its input twice (local positions and bucket
    sizes); for an expensive input this computes it once and cuts the
    lineage there.
    """
    part = list(partition)
    if materialize:
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    local = df.withColumn("_bucket", bucket).withColumn(
        "_local",
        F.row_number().over(Window.partitionBy(*part, "_bucket").orderBy(*order)) - F.lit(1),
    )
    # Bucket sizes come from the numbered rows themselves, so both branches
    # start from the same exchange and the input is computed once.
    counts = local.groupBy(*part, "_bucket").agg((F.max("_local") + F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, [*part, "_bucket"])
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_local", "_offset")
    )


def page_bucket(page_no: str = "page_no", pages_per_bucket: int = 1024) -> Column:
    """Bucket of registry positions: a run of consecutive page numbers."""
    return F.floor(F.col(page_no) / F.lit(pages_per_bucket))
