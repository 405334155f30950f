"""Scan of the registry's paged metadata endpoint as a Spark data source.

``spark.read.format("registry_pages").option("base_url", ...).load()``
returns one row per fetched page in the shape of ``registry_pages``
(page_no, request_token, fetched_at, body). A token cursor is inherently
sequential (each token is known only after the previous page arrives), so
the scan is one partition that streams pages as it fetches them; all
further work runs on the saved pages in parallel.

Each action on the source re-fetches the registry, so ``save_scan`` writes
the pages once to a folder and returns them from there. A scan is whole or it
fails: a page without a readable next token is fetched again, ``retries``
times, and then stops the scan with an error, as does a repeated token, since
following it would loop.
"""

from __future__ import annotations

import datetime as dt
import json
import time

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from schemadrift.session import ship_package

METADATA_PATH = "oracle/metadata"
RETRIES = 3
# A reader takes thousands of rows of a file at once; these are large.
PAGES_PER_FILE = 256
PAGES_SCHEMA = pa.schema(
    [("page_no", pa.int64()), ("request_token", pa.string()), ("fetched_at", pa.timestamp("us", "UTC")), ("body", pa.string())]
)
PAGES_DDL = "page_no bigint, request_token string, fetched_at timestamp, body string"


class ScanFailed(RuntimeError):
    """The registry answered with an error or a page that cannot be followed."""


def _next_token(body: str) -> tuple[str | None, str | None]:
    """(next token, problem) of a response body; the last page has no token."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None, "page is not JSON"
    if not isinstance(doc, dict):
        return None, "page is not a JSON object"
    token = doc.get("nextPageToken")
    if token is not None and not isinstance(token, str):
        return None, "nextPageToken is not text"
    return token or None, None


def register(spark: SparkSession) -> None:
    ship_package(spark)
