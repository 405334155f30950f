"""Helpers shared by the text operators: Arrow batches, ids and checkpoints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemadrift.session import ensure_checkpoint_dir, ship_package

BATCH_BYTES = 8 << 20
#: Parts into which the rows of one key are dealt when they are joined.
PLACES = 64


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs a re-read and
    not the work before it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _place(by: str) -> Column:
    return F.pmod(F.xxhash64(by), F.lit(PLACES)).cast("int")


def places(by: str) -> Column:
    """For a group's row: the parts that its members fall into by a column, as the bits of a long."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _place(by)))


def join_in_places(rows: DataFrame, groups: DataFrame, keys: list[str], by: str) -> DataFrame:
    """Each row with its group's values, joined so that one group's rows spread over tasks.

    ``groups`` has a row for each key, whose column ``places`` was made by
    ``places(by)`` over the same rows. It is copied to those parts only, so
    there are never more copies than rows.
    """
    held = F.filter(F.sequence(F.lit(0), F.lit(PLACES - 1)), lambda i: F.getbit("places", i) == 1)
    copies = groups.withColumn("place", F.explode(held)).drop("places")
    return rows.withColumn("place", _place(by)).join(copies, [*keys, "place"]).drop("place")


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package available to the Python workers.

    Batches are limited by bytes, as a set number of long texts could fill an
    executor's memory, and each task gives back what its batches took.
    The limit is the session's, so it stays set for later queries.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def text_bytes(text: str = "text") -> Column:
    """A text column as UTF-8 bytes; null is the empty text."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def portions(batches: Iterator[pa.RecordBatch], text_at: int, limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batches in runs of rows whose texts add up to about ``limit`` bytes.

    Working memory then follows the larger of the limit and one text. A batch
    without rows is passed on as it is.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def int64s(column: pa.Array) -> np.ndarray:
    """A non-null integer column of an Arrow batch as int64."""
    return column.to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
