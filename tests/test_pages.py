"""Token links between stored pages: chain order and scan problems.

Page bodies here are made up for the tests.
"""

from __future__ import annotations

from schemadrift.sources.pages import page_chain, page_check
from tests.helpers import pages_df


def page(token):
    return {"items": [], "nextPageToken": token}


def test_chain_follows_tokens_not_page_numbers(spark):
    pages = pages_df(
        spark,
        [
            (10, None, page("b")),
            (11, "c", page(None)),
            (12, "b", page("c")),
            (13, "zz", page("a")),
            (12, "b", page("c")),
        ],
    )
    got = sorted((r.chain_pos, r.page_no) for r in page_chain(pages).collect())
    assert got == [(0, 10), (1, 12), (2, 11)]


def test_chain_stops_before_a_cycle(spark):
    pages = pages_df(spark, [(0, None, page("a")), (1, "a", page("b")), (2, "b", page("a")), (3, "x", page(None))])
    got = sorted((r.chain_pos, r.page_no) for r in page_chain(pages).collect())
    assert got == [(0, 0), (1, 1), (2, 2)]


def test_long_chain(spark):
    n = 70
    rows = [(i, None if i == 0 else f"t{i}", page(f"t{i + 1}" if i + 1 < n else None)) for i in range(n)]
    rows = [(n - 1 - p, tok, body) for p, tok, body in rows]
    got = sorted((r.chain_pos, r.page_no) for r in page_chain(pages_df(spark, rows)).collect())
    assert got == [(i, n - 1 - i) for i in range(n)]


def test_check_reports_scan_problems(spark):
    pages = pages_df(
        spark,
        [
            (0, "x", page("a")),
            (1, "a", page("b")),
            (2, "q", page("c")),
            (3, "c", page(None)),
            (4, "c", "not json"),
        ],
    )
    got = sorted((r.page_no, r.problem) for r in page_check(pages).collect())
    assert got == [
        (0, "FIRST_HAS_TOKEN"),
        (2, "BROKEN_LINK"),
        (3, "REPEATED_TOKEN"),
        (4, "BROKEN_LINK"),
        (4, "REPEATED_TOKEN"),
        (4, "TRAILING_PAGE"),
    ]
