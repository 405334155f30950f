"""Reading the input tables of a data folder with only the columns a query needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAGE_COLUMNS = ("page_no", "request_token", "body")
CATALOG_COLUMNS = ("db_name", "table_name", "ordinal", "column_name", "column_type")


def read(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "registry_pages", PAGE_COLUMNS)


def catalog(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    return read(spark, data_dir, "catalog_columns", [*CATALOG_COLUMNS, *extra])


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "table_requests", ("request_id", "qualified_name"))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "deliveries")
