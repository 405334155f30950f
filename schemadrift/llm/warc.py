"""A content-addressed archive of web records.

Equal pages are archived again and again, so an archive keeps two tables. One
holds every payload once, under its SHA-256 digest. The other holds every
record's header exactly as it stands in a WARC file, with the digest of its
payload. Joined on the digest, they give back the original records, byte for
byte, whose payloads are checked against both digests while they are read.

A payload that a third of all records share doesn't gather in one task: its
copies are merged before they are shuffled, and it is dealt out in as many
shards as its records need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemadrift.llm.common import text_bytes

#: Payloads below this size are stored in full each time they are met, as a revisit would save little.
LEAST_REVISITED = 1000
#: Records that one task joins with a payload they share.
SHARD = 10_000
#: Tasks over which a shared payload's records spread while they are written.
SPREAD = 32
LINE = "\r\n"
RECORD_ID = "urn:page:"


def record_headers(record: Column, refers_to: Column, url: Column, sha1: Column, length: Column, date: str) -> Column:
    """The header of a WARC record, up to and with the empty line after it.

    A record that refers to another is a revisit and has no block of its own.
    Fields without a value are left out.
    """
    # A line end in an address would start another field.
    target = F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    name = lambda value: F.concat(F.lit(f"<{RECORD_ID}"), value.cast("string"), F.lit(">"))
    revisit = refers_to.isNotNull()
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": name(F.coalesce(record.cast("string"), F.lit(""))),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1),
        "WARC-Refers-To": name(refers_to),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.when(~revisit, "text/html; charset=utf-8"),
        "Content-Length": F.when(revisit, F.lit(0)).otherwise(length).cast("string"),
    }
    lines = [F.concat(F.lit(f"{field}: "), value) for field, value in fields.items()]
    return F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *lines), F.lit(LINE * 2))


def header_field(header: Column, name: str) -> Column:
    """The text of one header field, null where the header has none."""
    found = F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def _page(header: Column, field: str) -> Column:
    return F.regexp_extract(F.coalesce(header_field(header, field), F.lit("")), rf"^<{RECORD_ID}(-?[0-9]+)>$", 1).try_cast("long")


def write_archive(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Archive each page as a WARC record in ``folder``, which must be new.

    Of records with equal payloads of ``LEAST_REVISITED`` bytes or more, the
    one with the largest id is the response and the others revisit it. Rows
    that repeat that id are responses too, and all are where none has an id.
    A null page is an empty payload. ``date`` is the time of all records, as
    in ``2027-01-08T12:00:00Z``. Other columns are not read.
    """
    payload = text_bytes(html_col)
    rows = pages.select(F.col(id_col).cast("long").alias("record"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"sha256": F.sha2("payload", 256), "sha1": F.sha1("payload"), "length": F.octet_length("payload").cast("long")})
    # Copies become one before the shuffle.
    stored = rows.groupBy("sha256").agg(F.any_value("payload").alias("payload"), F.count("*").alias("copies"))
    stored.withColumn("shards", F.ceil(F.col("copies") / SHARD)).drop("copies").write.parquet(f"{folder}/payloads")

    part = F.pmod(F.xxhash64("record", "url"), F.lit(SPREAD))
    shared = rows.groupBy("sha256").agg(F.max("record").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    shared = shared.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    records = rows.drop("payload").withColumn("part", part).join(shared, ["sha256", "part"], "left")
    refers_to = F.when((F.col("length") >= LEAST_REVISITED) & ~F.col("record").eqNullSafe(F.col("first")), F.col("first"))
    header = record_headers(F.col("record"), refers_to, F.col("url"), F.col("sha1"), F.col("length"), date)
    shard = F.pmod(F.xxhash64("url", "record"), F.ceil(F.coalesce("copies", F.lit(1)) / SHARD))
    records.select("sha256", shard.alias("shard"), header.alias("header")).write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``header, payload, payload_bytes, payload_digest`` of every record, revisits with the payload they refer to.

    Fails where a payload doesn't have the digest it is stored under, or a
    record's own digest is another one. Digests are taken once for each stored
    payload, and payloads are only shuffled if the caller uses them.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    intact = F.sha2("payload", 256) == F.col("sha256")
    digest = F.when(intact, F.sha1("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "sha256")))
    stored = stored.select("sha256", "shards", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), digest.alias("payload_digest"))
    stored = stored.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    records = spark.read.parquet(f"{folder}/records").join(stored, ["sha256", "shard"], "left")
    named = F.concat(F.lit("sha1:"), F.col("payload_digest")).eqNullSafe(header_field(F.col("header"), "WARC-Payload-Digest"))
    digest = F.when(named, F.col("payload_digest")).otherwise(F.raise_error(F.concat(F.lit("no payload for "), F.col("header"))))
    return records.select("header", "payload", "payload_bytes", digest.alias("payload_digest"))


def warc_records(archive: DataFrame) -> DataFrame:
    """``record``: the bytes of each record as in a WARC file; one after the other they are such a file."""
    block = F.when(header_field(F.col("header"), "WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return archive.select(F.concat(F.col("header").cast("binary"), block, F.lit(LINE.encode() * 2)).alias("record"))


def record_index(archive: DataFrame) -> DataFrame:
    """One row for each record: its page, the size and SHA-1 digest of its payload, its type and the page it refers to."""
    header = F.col("header")
    return archive.select(
        _page(header, "WARC-Record-ID").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        header_field(header, "WARC-Type").alias("record_type"),
        _page(header, "WARC-Refers-To").alias("refers_to"),
    )
