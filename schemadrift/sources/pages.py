"""Consistency of stored registry pages: token links, order and completeness.

The registry is scanned by following ``nextPageToken`` links. These
operators check stored pages against that protocol and recover the order
in which a scan met them. "Previous page" and "chain position" are computed
with bucketed numbering and pointer doubling (O(log n) join rounds), never
with a single-task window or a driver-side walk.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemadrift.operators.ordering import number_rows, page_bucket
from schemadrift.session import ensure_checkpoint_dir
from schemadrift.sources.registry import parse_pages

FIRST_HAS_TOKEN = "FIRST_HAS_TOKEN"
BROKEN_LINK = "BROKEN_LINK"
REPEATED_TOKEN = "REPEATED_TOKEN"
TRAILING_PAGE = "TRAILING_PAGE"
LAST_HAS_TOKEN = "LAST_HAS_TOKEN"


def page_links(pages: DataFrame) -> DataFrame:
    """page_no, request_token, token (nextPageToken; null when absent or not an object), is_object."""
    p = parse_pages(pages)
    return p.select(
        "page_no",
        "request_token",
        "token",
        (F.col("page_problem").isNull() | (F.col("page_problem") != "PAGE_NOT_JSON")).alias("is_object"),
    )


def page_check(pages: DataFrame) -> DataFrame:
    """One row per problem of the stored scan: (page_no, problem)."""
    # The links are stored once, as everything below reads them and no body again.
    links = number_rows(page_links(pages), ["page_no"], page_bucket("page_no"), out="rank", materialize=True)
    prev = links.select((F.col("rank") + 1).alias("rank"), F.col("token").alias("prev_token"))
    with_prev = links.join(prev, "rank", "left")
    # Two scalars of the whole scan: the last rank and the first page that
    # ends the scan. They are read once and used as literals.
    last_rank = links.agg(F.max("rank")).first()[0]
    end_page_no = (
        links.where(F.col("is_object") & (F.col("token").isNull() | (F.col("token") == "")))
        .agg(F.min("page_no"))
        .first()[0]
    )
    repeated = (
        links.where(F.col("request_token").isNotNull())
        .groupBy("request_token")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("request_token", F.lit(True).alias("_repeated"))
    )
    x = with_prev.join(repeated, "request_token", "left").withColumns(
        {
            "last_rank": F.lit(last_rank).cast("bigint"),
            "end_page_no": F.lit(end_page_no).cast("bigint"),
        }
    )
    broken = (F.col("rank") > 0) & (
        F.col("request_token").isNull() | F.col("prev_token").isNull() | (F.col("request_token") != F.col("prev_token"))
    )
    problems = F.array(
        F.when((F.col("rank") == 0) & F.col("request_token").isNotNull(), F.lit(FIRST_HAS_TOKEN)),
        F.when(broken, F.lit(BROKEN_LINK)),
        F.when(F.col("_repeated").isNotNull(), F.lit(REPEATED_TOKEN)),
        F.when(F.col("page_no") > F.col("end_page_no"), F.lit(TRAILING_PAGE)),
        F.when(
            (F.col("rank") == F.col("last_rank")) & F.col("token").isNotNull() & (F.col("token") != ""),
            F.lit(LAST_HAS_TOKEN),
        ),
    )
    return x.select("page_no", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))


def _materialize(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def page_chain(pages: DataFrame) -> DataFrame:
    """Pages in the order a scan met them: (page_no, chain_pos).

    next(p) is the smallest page_no whose request_token equals p's token.
    The chain starts at the smallest page with a null request_token and
    stops at a null or unmatched token, or before revisiting a page.

    Pointer doubling: J[k] maps a page to its 2^k-th successor, and the
    set of (page, position) pairs covering positions [0, 2^(k+1)) is the
    set covering [0, 2^k) plus its image under J[k] shifted by 2^k. After
    ceil(log2 n) rounds every position is covered; a page's first position
    is its chain position. Each round's tables are checkpointed to the
    shared folder so plans stay small and lost executors recompute little.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    links = page_links(pages).select(
        "page_no", "request_token", F.when(F.col("token") != "", F.col("token")).alias("token")
    )
    links = _materialize(links)
    targets = (
        links.where(F.col("request_token").isNotNull())
        .groupBy(F.col("request_token").alias("token"))
        .agg(F.min("page_no").alias("to"))
    )
    jump = _materialize(
        links.select(F.col("page_no").alias("node"), "token").join(targets, "token", "left").select("node", "to")
    )
    start = links.where(F.col("request_token").isNull()).agg(F.min("page_no").alias("node"))
    reached = _materialize(start.where(F.col("node").isNotNull()).select("node", F.lit(0).cast("bigint").alias("pos")))
    n = jump.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2))))
    for k in range(rounds):
        step = 1 << k
        moved = reached.join(jump, "node").where(F.col("to").isNotNull()).select(
            F.col("to").alias("node"), (F.col("pos") + F.lit(step)).alias("pos")
        )
        reached = _materialize(reached.unionByName(moved).where(F.col("pos") < F.lit(n)))
        if k + 1 < rounds:
            hop = jump.select(F.col("node").alias("mid"), F.col("to").alias("to2"))
            j2 = jump.join(hop, jump["to"] == hop["mid"], "left")
            jump = _materialize(j2.select("node", F.col("to2").alias("to")))
    return reached.groupBy(F.col("node").alias("page_no")).agg(F.min("pos").alias("chain_pos"))
