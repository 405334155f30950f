"""Registry pages as a stream: continuous decoding and continuous reconciliation.

Pages may arrive in any order and a page_no may arrive more than once, in
the same or a later micro-batch. Both queries de-duplicate pages with
Structured Streaming's stateful ``dropDuplicates(["page_no"])`` (the state
holds one key per page, checkpointed with the query) and write their
outputs from ``foreachBatch`` into folders partitioned by batch id. A
replayed micro-batch overwrites its own partition, so a restart after a
stop neither loses nor duplicates rows.

Reconciliation keeps a current snapshot table as an append-only upsert
log: each micro-batch recomputes only the tables its items touch (from all
of their items so far) and appends one row per touched table, either its
new snapshot or a tombstone when the table now matches. The current table
is the latest row per table, read with one aggregation. Items are stored in
folders by hash of their table, so a micro-batch reads back only the folders
its own tables are in.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from schemadrift.functions.keys import TYPE_RULES, table_key
from schemadrift.operators import compare as cmp
from schemadrift.operators import registry_tables as rt
from schemadrift.operators.ordering import number_rows, page_bucket
from schemadrift.sources import catalog as cat
from schemadrift.sources.registry import registry_decode, registry_validate

PAGES_DDL = "page_no bigint, request_token string, fetched_at timestamp, body string"


def read_pages_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Registry pages arriving as Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(PAGES_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _read_batches(spark: SparkSession, path: str, schema: str, below: int | None = None) -> DataFrame:
    """Rows of all committed micro-batches (optionally only those before ``below``)."""
    try:
        df = spark.read.schema(schema + ", batch_id bigint").parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":  # only a table that has no batch yet is empty
            raise
        return spark.createDataFrame([], schema + ", batch_id bigint")
    return df.where(F.col("batch_id") < below) if below is not None else df


ITEMS_DDL = (
    "page_no bigint, item_pos int, table_id bigint, table_name string, column_name string, column_type string, "
    "placeholder_1 string, placeholder_2 string, placeholder_3 string, placeholder_4 string, placeholder_5 string"
)
REJECTS_DDL = "page_no bigint, item_pos int, problem string"


def start_decode_stream(
    pages: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Decode pages into ``out_dir/items`` and ``out_dir/rejects`` as they arrive."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _overwrite(registry_decode(batch), f"{out_dir}/items/batch_id={batch_id}")
        _overwrite(registry_validate(batch), f"{out_dir}/rejects/batch_id={batch_id}")

    writer = pages.dropDuplicates(["page_no"]).writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def decoded_items(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_batches(spark, f"{out_dir}/items", ITEMS_DDL).drop("batch_id")


def stream_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_batches(spark, f"{out_dir}/rejects", REJECTS_DDL).drop("batch_id")


BUCKETS = 256


def bucketed_items(pages: DataFrame) -> DataFrame:
    """Decoded items of ``pages`` with the ``bucket`` of their table."""
    bucket = F.pmod(F.xxhash64(table_key("table_name")), F.lit(BUCKETS)).cast("int")
    return registry_decode(pages).withColumn("bucket", bucket).repartition("bucket")


def items_of_buckets(spark: SparkSession, out_dir: str, buckets: list[int], last_batch: int) -> DataFrame:
    """All items stored up to a micro-batch for the tables of some buckets."""
    stored = _read_batches(spark, f"{out_dir}/items", f"{ITEMS_DDL}, bucket int", below=last_batch + 1)
    return stored.where(F.col("bucket").isin(buckets)).drop("batch_id", "bucket")


UPSERT_DDL = (
    "table_key string, cleared boolean, first_page_no bigint, first_item_pos int, table_id bigint, "
    "table_name string, reason string, columns "
    + cmp.SNAPSHOT_COLUMNS_TYPE.simpleString()
)


def start_reconcile_stream(
    pages: DataFrame,
    catalog_columns: DataFrame,
    db: str,
    out_dir: str,
    checkpoint: str,
    type_rules=TYPE_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``out_dir``'s snapshot table current as registry pages arrive."""
    spark = pages.sparkSession
    catalog_rows = cat.database_rows(catalog_columns, db, type_rules)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        items_path = f"{out_dir}/items/batch_id={batch_id}"
        bucketed_items(batch).write.mode("overwrite").partitionBy("bucket").parquet(items_path)
        _overwrite(registry_validate(batch), f"{out_dir}/rejects/batch_id={batch_id}")
        stored = spark.read.schema(f"{ITEMS_DDL}, bucket int").parquet(items_path)
        touched = rt.with_keys(stored, type_rules).select("table_key").distinct()
        buckets = [r.bucket for r in stored.select("bucket").distinct().collect()]  # BUCKETS rows at most
        all_items = items_of_buckets(spark, out_dir, buckets, batch_id)
        keyed = rt.with_keys(all_items, type_rules).join(touched, "table_key", "left_semi")
        inputs = cmp.Inputs(keyed, catalog_rows.join(touched, "table_key", "left_semi"))
        snaps = inputs.snapshots(numbered=False).withColumn("table_key", F.col("table_name"))
        upserts = touched.join(snaps, "table_key", "left").select(
            "table_key",
            F.col("reason").isNull().alias("cleared"),
            "first_page_no",
            "first_item_pos",
            "table_id",
            "table_name",
            "reason",
            "columns",
        )
        _overwrite(upserts, f"{out_dir}/snapshots/batch_id={batch_id}")

    writer = pages.dropDuplicates(["page_no"]).writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current snapshot table: latest upsert per table, tombstones dropped, numbered.

    The latest upserts are found and numbered without their columns, which
    are read once, for the numbered tables alone.
    """
    log = _read_batches(spark, f"{out_dir}/snapshots", UPSERT_DDL)
    place = F.struct("batch_id", "cleared", "first_page_no", "first_item_pos")
    latest = log.groupBy("table_key").agg(F.max(place).alias("r")).select("table_key", "r.*").where(~F.col("cleared"))
    numbered = number_rows(latest, ["first_page_no", "first_item_pos"], page_bucket("first_page_no"), out="snapshot_no")
    return log.join(numbered.select("table_key", "batch_id", "snapshot_no"), ["table_key", "batch_id"]).select(*cmp.SNAPSHOT_OUTPUT)
