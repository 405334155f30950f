"""Secrets in texts, found through an inverted index of trigrams.

Each rule's pattern is turned into a Boolean query over trigrams that any
match must contain. The index lists, for every trigram that some query asks
for, the documents that hold it; intersecting the lists gives a rule's
candidates, and only those are searched with the pattern. A rule whose
pattern has no mandatory trigram searches every document.

All work on texts is done by built-in SQL functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

MOST_STRINGS = 64
COPIES = 16


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


CREDENTIALS = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=20),
    Rule("hex", r"[0-9a-f]+", shortest=24),
)
KEY_FORMATS = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]+", shortest=40),
    Rule("chat_app", r"xox[abprs]-[A-Za-z0-9-]+", shortest=20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

#: An "and" of "or"s of "and"s: every clause needs one alternative with all its trigrams.
Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that every match of a pattern holds; empty if none is mandatory."""
    clauses: Query = []

    def strings(op, arg) -> set[str] | None:
        """All texts a part of the pattern matches, if they are few."""
        if op is ops.LITERAL:
            return {chr(arg).lower()}
        if op is ops.IN and all(kind is ops.LITERAL for kind, _ in arg):
            return {chr(c).lower() for _, c in arg}
        if op is ops.SUBPATTERN:
            return joined(arg[3])
        if op is ops.BRANCH:
            parts = [joined(branch) for branch in arg[1]]
            return None if None in parts else set().union(*parts)
        if op is ops.MAX_REPEAT and arg[1] == 1 and (once := joined(arg[2])) is not None:
            return once | {""} if arg[0] == 0 else once
        return None

    def joined(parts) -> set[str] | None:
        found = {""}
        for op, arg in parts:
            if (more := strings(op, arg)) is None or len(found) * len(more) > MOST_STRINGS:
                return None
            found = {a + b for a, b in product(found, more)}
        return found

    def require(found: set[str]) -> None:
        if min(map(len, found)) >= 3:
            clauses.append([frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(found)])

    run = {""}
    for op, arg in _parser.parse(pattern):
        more = strings(op, arg)
        if more is None or len(run) * len(more) > MOST_STRINGS:
            require(run)
            run = {""} if more is None else more
        else:
            run = {a + b for a, b in product(run, more)}
    require(run)
    return clauses


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def candidates(docs: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """``key, rules`` for documents (``key, text``) that meet the trigram query of at least one rule."""
    asked = sorted({t for query in queries.values() for clause in query for some in clause for t in some})
    low = docs.select("key", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in asked]))
    postings = low.select("key", F.explode(held).alias("trigram"))
    lists = postings.groupBy("key").agg(F.collect_set("trigram").alias("trigrams"))

    def meets(query: Query) -> Column:
        has = lambda t: F.array_contains("trigrams", t)
        every = lambda xs: reduce(Column.__and__, xs)
        return every([reduce(Column.__or__, [every([has(t) for t in sorted(some)]) for some in clause]) for clause in query])

    rules = F.array_compact(F.array(*[F.when(meets(query), F.lit(kind)) for kind, query in queries.items()]))
    return lists.select("key", rules.alias("rules")).where(F.size("rules") > 0)


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Start, rule number, kind and end (code points, end exclusive) of all matches of one rule."""
    pattern = F.lit(rule.pattern)
    hits, values = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group))
    # What lies between matches gives their places: SQL has no function for them.
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), hits.alias("hit"), values.alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>").alias("found"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        new = F.when(F.length(x["value"]) >= rule.shortest, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(end.alias("at"), new.alias("found"))

    return F.aggregate(steps, empty, step, lambda done: done["found"])


def with_secret_spans(
    docs: DataFrame, rules: tuple[Rule, ...] = CREDENTIALS + KEY_FORMATS, text_col: str = "text", out: str = "secret_spans"
) -> DataFrame:
    """``docs`` and ``out``: an array of ``start, rule, kind, end`` for every secret, by start, then rule.

    Matches of one rule never overlap and are taken from the left; those too
    short are dropped afterwards. A null text is empty. Rows are matched to
    the index by their text, so ids may be null or repeated, and other columns
    pass through unchanged; only ``out`` must be a new name.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows, text = docs.toDF(*names), f"c{docs.columns.index(text_col)}"
    key = F.xxhash64(_text(text))
    found = candidates(rows.select(key.alias("key"), _text(text).alias("text")), queries)
    # One text may have very many copies: they are spread by their other
    # columns, and the candidates, which hold no text, go to every part.
    plain = [F.col(n) for n, f in zip(names, docs.schema) if isinstance(f.dataType, (IntegralType, StringType))]
    found = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    own = F.pmod(F.xxhash64(*plain), F.lit(COPIES)).cast("int")
    # The candidates are the small side, so they are hashed and the texts need no sort.
    rows = rows.join(found.hint("shuffle_hash"), (key == F.col("key")) & (own == F.col("part")), "left")

    def of(rule: Rule, number: int) -> Column:
        # A cheap search for one long enough run spares most texts the full one.
        simple = re.fullmatch(r"(\[[^]]*\])\+", rule.pattern)
        likely = _text(text).rlike(f"{simple[1]}{{{rule.shortest}}}") if simple else F.lit(True)
        chosen = F.array_contains("rules", rule.kind) if rule.kind in queries else likely
        return F.when(chosen, _spans(_text(text), rule, number))

    none = F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>")
    spans = F.array_sort(F.concat(*[F.coalesce(of(rule, i), none) for i, rule in enumerate(rules)]))
    return rows.select(*names, spans.alias("spans")).toDF(*docs.columns, out)


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[removed]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        kept = F.when(s["start"] >= done["at"], F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.coalesce(kept, done["text"]).alias("text"))

    last = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, last)).otherwise(text)
