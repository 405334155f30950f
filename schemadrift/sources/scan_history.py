"""A lasting history of the registry's columns, extended scan by scan.

The history says which types a column had, and from which scan to which. It
lies in a folder of its own, where every scan taken in adds a part to two
tables: ``runs``, apart by whether the scan ended them or they last; and
``rejects``, what the scan's pages hold that can't be read. Ended runs are
never written again, so a scan costs what its own columns cost, however long
the history is.

A part counts once the log names it. A run that fails half-way leaves a part
that no log entry names, and the scan can be taken in again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemadrift.functions.keys import TYPE_RULES
from schemadrift.operators.history import column_states, extended_runs
from schemadrift.operators.registry_tables import with_keys
from schemadrift.sources.registry import registry_decode, registry_validate

RUN_COLUMNS = ("table_key", "column_key", "types", "from_scan", "to_scan")
RUN_DDL = "table_key string, column_key string, types array<string>, from_scan bigint, to_scan bigint"
LOG_DDL = "position bigint, scan string, part string"
REJECTS_DDL = "scan string, page_no bigint, item_pos int, problem string"


def scan_log(spark: SparkSession, folder: str) -> list:
    """The scans taken in so far, in order: position, name and part of each."""
    try:
        return spark.read.schema(LOG_DDL).parquet(f"{folder}/log").orderBy("position").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":  # only a history without scans is empty
            raise
        return []


def _read(spark: SparkSession, folder: str, table: str, log: list, schema: str) -> DataFrame:
    """The parts that some scans added to a table."""
    if not log:
        return spark.createDataFrame([], schema)
    paths = [f"{folder}/{table}/part={entry.part}" for entry in log]
    return spark.read.schema(schema).option("basePath", f"{folder}/{table}").parquet(*paths)


def _runs(spark: SparkSession, folder: str, log: list, lasts: bool) -> DataFrame:
    """The runs that some scans ended, or that lasted through them."""
    return _read(spark, folder, "runs", log, f"{RUN_DDL}, lasts boolean").where(F.col("lasts") == lasts).select(*RUN_COLUMNS)


def take_in_scan(spark: SparkSession, folder: str, scan: str, pages: DataFrame, type_rules=TYPE_RULES) -> bool:
    """Extend the history in ``folder`` by a scan's pages; returns whether it changed.

    Scans are taken in from the earliest to the latest, one at a time. One
    whose name the history knows changes nothing.
    """
    log = scan_log(spark, folder)
    if any(entry.scan == scan for entry in log):
        return False
    position, part = len(log), f"{len(log):06d}-{uuid.uuid4().hex[:12]}"
    registry_validate(pages).select(F.lit(scan).alias("scan"), "page_no", "item_pos", "problem").write.parquet(f"{folder}/rejects/part={part}")
    states = column_states(with_keys(registry_decode(pages), type_rules))
    runs = extended_runs(_runs(spark, folder, log[-1:], lasts=True), states, position)
    runs.withColumn("lasts", F.col("to_scan") == position).write.partitionBy("lasts").parquet(f"{folder}/runs/part={part}")
    entry = spark.createDataFrame([(position, scan, part)], LOG_DDL)
    entry.coalesce(1).write.mode("append").parquet(f"{folder}/log")
    return True


def history(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of successive scans in which a column kept its types."""
    log = scan_log(spark, folder)
    return _runs(spark, folder, log, lasts=False).unionByName(_runs(spark, folder, log[-1:], lasts=True))


def columns_at(spark: SparkSession, folder: str, position: int) -> DataFrame:
    """The registry's columns and their types as one scan had them."""
    return history(spark, folder).where(F.lit(position).between(F.col("from_scan"), F.col("to_scan"))).select("table_key", "column_key", "types")


def rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Pages and items that couldn't be taken in, with their scan and problem."""
    return _read(spark, folder, "rejects", scan_log(spark, folder), REJECTS_DDL).select("scan", "page_no", "item_pos", "problem")
