"""Decoding of saved registry pages into registry column items.

A page is one response of the registry's paged metadata endpoint:
``{"items": [...], "nextPageToken": "..."}``. A body of regular form, whose
items are flat and all valid, is read straight into columns. Any other is parsed
into a VARIANT, so absent keys, JSON nulls, integers, fractions, booleans
and texts stay distinguishable without a Python round trip. Pages are
de-duplicated by ``page_no`` before parsing (one shuffle on the page key);
everything after that is a per-row projection and an explode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_KEYS = ("table_id", "table_name", "column_name", "column_type")
PLACEHOLDERS = tuple(f"placeholder_{i}" for i in range(1, 6))

# Page problems
PAGE_NOT_JSON = "PAGE_NOT_JSON"
ITEMS_NOT_ARRAY = "ITEMS_NOT_ARRAY"
# Item problems, in the order they are checked
NOT_OBJECT = "NOT_OBJECT"
MISSING_KEY = "MISSING_KEY"
NULL_NAME = "NULL_NAME"
BAD_TABLE_ID = "BAD_TABLE_ID"
BAD_COLUMN_TYPE = "BAD_COLUMN_TYPE"

# JSON white space allowed before the opening brace of an object.
_JSON_WS = " \t\n\r"

# The parser ignores text after the first value. As the first element of an
# array that ends in this mark, a body counts only if it is one whole value.
_END = "end of the registry page"

# A VARIANT sorts an object's keys and rewrites fractions. Bodies with such a
# placeholder, or a long number, are read again for its text as it stands.
_WRITTEN_ANEW = r'"placeholder_[1-5]"\s*:\s*(?:[\[{]|-?[0-9]+[.eE]|-?[0-9]{18})'
_TEXT_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*)'
# Put before a number to carry it through a JSON parser as text.
_NUMBER = "\ue000"

# A regular body: one object with an array of flat items, each of which has the
# required keys with values of their types. Repeated groups give nothing back, so a
# long page costs no more for each item than a short one. Control characters stand
# one by one and names have plain repeats, as such character sets match fastest.
_WS = r"[ \t\n\r]*"
_CHARS = r'[^"\\' + "".join(f"\\x{c:02x}" for c in range(32)) + "]*"
_TEXT = rf'"{_CHARS}(?:\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{{4}}){_CHARS})*+"'
_INTEGER = "(?:0|-?[1-9][0-9]{0,16})"


def _regular_page() -> str:
    is_, comma = f"{_WS}:{_WS}", f"{_WS},{_WS}"
    required = [
        f'"table_id"{is_}(?:{_INTEGER}|null)',
        f'"table_name"{is_}{_TEXT}',
        f'"column_name"{is_}{_TEXT}',
        f'"column_type"{is_}(?:{_TEXT}|null)',
    ]
    other = rf'(?!"(?:{"|".join(REQUIRED_KEYS)}|problem)")"\w+"{is_}(?:{_TEXT}|null|true|false|{_INTEGER})'
    pair = f"(?:{'|'.join([other, *required])})"
    # The usual order of keys needs no search for each of them.
    has_all = "".join(rf'(?=[^}}]*"{k}"{_WS}:)' for k in REQUIRED_KEYS)
    item = rf"\{{{_WS}(?:{comma.join(required)}|{has_all}{pair})(?:{comma}{pair})*+{_WS}\}}"
    token = f'"nextPageToken"{is_}(?:{_TEXT}|null)'
    items = rf'"items"{is_}\[{_WS}(?:{item}(?:{comma}{item})*+)?+{_WS}\]'
    return rf"\A{_WS}\{{{_WS}(?:{token}{comma})?+{items}(?:{comma}{token})?+{_WS}\}}{_WS}\z"


_REGULAR = _regular_page()

ITEM_COLUMNS = (
    "page_no",
    "item_pos",
    "table_id",
    "table_name",
    "column_name",
    "column_type",
    *PLACEHOLDERS,
)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page_no; stored copies of a page are identical.

    The de-duplicating shuffle keeps the session's shuffle partition count:
    a page is small in bytes but costly to parse, and adaptive coalescing,
    which sizes partitions by bytes, would pack the parse into a few tasks.
    The explicit count only pins the partitioning of the one shuffle the
    de-duplication needs anyway. Copies are identical rows, so ``distinct``
    removes them as a hash aggregate within each page_no partition.
    """
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pages.repartition(n, "page_no").distinct()


def _kind(v: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), VOID, ..."""
    return F.schema_of_variant(v)


def _numbers_as_text(body: str) -> Column:
    """A JSON text with each number as a marked string, digit for digit."""
    # Control characters never stand in JSON strings, so they can hold the places.
    held = F.regexp_replace(body, _TEXT_OR_NUMBER, "$1\x01$2\x02")
    for old, new in (("\x01\x02", ""), ("\x01", f'"{_NUMBER}'), ("\x02", '"')):
        held = F.replace(held, F.lit(old), F.lit(new))
    return held


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse distinct pages into page_no, request_token, token, page_problem, items.

    ``token`` is the page's nextPageToken as text (null when absent, null or
    the body is not a JSON object). ``items`` is an array of VARIANT values,
    null when the page has no items key or is rejected. ``plain`` holds the
    items' known keys as text, and ``texts`` the items' own JSON texts where a
    placeholder needs them, else null.
    """
    cols = ["page_no", "body"] + (["request_token"] if "request_token" in pages.columns else [])
    return _parsed(distinct_pages(pages.select(*cols)))


def _parsed(pages: DataFrame, *kept: str) -> DataFrame:
    # Repeated keys resolve to the last one, whatever the caller's session says.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = (
        pages.withColumn("_all", F.try_parse_json(F.concat(F.lit("["), "body", F.lit(f', "{_END}"]'))))
        .withColumn(
            "_is_object",
            F.ltrim(F.col("body"), F.lit(_JSON_WS)).startswith("{")
            & F.coalesce(F.try_variant_get("_all", "$[1]", "string") == _END, F.lit(False)),
        )
        .withColumn("_doc", F.try_variant_get("_all", "$[0]", "variant"))
    )
    items_raw = F.try_variant_get("_doc", "$.items", "variant")
    items_arr = F.try_variant_get("_doc", "$.items", "array<variant>")
    out = doc.select(
        "page_no",
        *kept,
        (F.col("request_token") if "request_token" in pages.columns else F.lit(None).cast("string")).alias(
            "request_token"
        ),
        F.when(F.col("_is_object"), F.try_variant_get("_doc", "$.nextPageToken", "string")).alias("token"),
        F.when(~F.col("_is_object"), F.lit(PAGE_NOT_JSON))
        .when(items_raw.isNotNull() & items_arr.isNull(), F.lit(ITEMS_NOT_ARRAY))
        .alias("page_problem"),
        F.when(F.col("_is_object"), items_arr).alias("items"),
        F.from_json("body", _PLAIN_ITEMS)["items"].alias("plain"),
        F.when(F.col("body").rlike(_WRITTEN_ANEW), F.from_json(_numbers_as_text("body"), "items array<string>")["items"]).alias("texts"),
    )
    return out


ITEM_KEYS = (*REQUIRED_KEYS, *PLACEHOLDERS)
_PLAIN_ITEMS = "items array<struct<" + ",".join(f"{k}:string" for k in ITEM_KEYS) + ">>"
# A regular page's items have no such key as "problem", which leaves it null.
_VALID_ITEMS = _PLAIN_ITEMS.replace("struct<table_id:string", "struct<problem:string,table_id:bigint")
# One cast turns an item object into a struct of its known keys, each kept
# as a VARIANT: an absent key is a SQL null, a JSON null is a VARIANT null.
# A non-object item casts to null.
_ITEM_STRUCT = "struct<" + ",".join(f"{k}:variant" for k in ITEM_KEYS) + ">"


def _as_struct(item: Column) -> Column:
    return F.try_variant_get(item, "$", _ITEM_STRUCT)


def _item_problem(s: Column) -> Column:
    """The first problem of an item (given as its key struct), null when valid."""
    missing = F.lit(False)
    for k in REQUIRED_KEYS:
        missing = missing | s[k].isNull()
    bad_name = (_kind(s["table_name"]) != "STRING") | (_kind(s["column_name"]) != "STRING")
    bad_id = ~_kind(s["table_id"]).isin("BIGINT", "VOID")
    bad_type = ~_kind(s["column_type"]).isin("STRING", "VOID")
    return (
        F.when(s.isNull(), F.lit(NOT_OBJECT))
        .when(missing, F.lit(MISSING_KEY))
        .when(bad_name, F.lit(NULL_NAME))
        .when(bad_id, F.lit(BAD_TABLE_ID))
        .when(bad_type, F.lit(BAD_COLUMN_TYPE))
    )


def _is_regular() -> Column:
    return F.coalesce(F.col("body").rlike(_REGULAR), F.lit(False))


def page_items(pages: DataFrame) -> DataFrame:
    """Every item of every accepted page, with its problem (null when valid).

    Columns: page_no, item_pos, problem and the item's fields.

    Each body is parsed once, in the way that its form allows. Filters on
    values derived from the parse would be pushed below the projection and
    re-parse the body once per predicate, so nothing is filtered before
    the explode; the outer explode also keeps the optimizer from inferring
    such a filter. Rows without an item (rejected or empty pages) are
    dropped after the explode.
    """
    told = distinct_pages(pages.select("page_no", "body")).withColumn("_regular", _is_regular())
    regular, other = (F.when(F.col("_regular") == is_so, F.col("body")) for is_so in (True, False))
    parsed = _parsed(told.select("page_no", regular.alias("regular"), other.alias("body")), "regular")
    # Items leave the generator as plain values: as a VARIANT, each key of
    # each item would carry a copy of the page's whole dictionary of keys.
    # An item that isn't an object can upset the reading of the plain ones.
    plain = F.when(F.size("plain") == F.size("items"), F.col("plain"))
    parsed = parsed.withColumn("plain", plain)
    read = lambda s, i: F.struct(_item_problem(s).alias("problem"), *_item_fields(s, F.get("plain", i), F.get("texts", i)))
    items = F.coalesce(F.from_json("regular", _VALID_ITEMS)["items"], F.transform(F.transform("items", _as_struct), read))
    exploded = parsed.select("page_no", F.posexplode_outer(items).alias("item_pos", "x"))
    return exploded.where(F.col("item_pos").isNotNull()).select("page_no", "item_pos", "x.*")


def _placeholder(s: Column, text: Column, key: str) -> Column:
    """A placeholder's text, or the compact JSON text of any other value."""
    written = F.regexp_replace(F.from_json(text, f"{key} string")[key], f'"?{_NUMBER}([^"]*)"?', "$1")
    own_text = text.isNotNull() & ~_kind(s[key]).isin("STRING", "VOID")
    return F.when(own_text, written).otherwise(F.try_variant_get(s[key], "$", "string"))


def _item_fields(s: Column, plain: Column, text: Column) -> list[Column]:
    """The known keys of a valid item.

    Reading a text from a VARIANT costs far more than parsing it, so that is
    left for items whose plain reading is missing or may differ: numbers and
    nested values that are written anew, and minus zero.
    """
    field = lambda k, read: F.when(plain.isNull(), read).otherwise(plain[k])
    rare = lambda k: text.isNotNull() | plain.isNull() | (plain[k] == "-0")
    return [
        F.when(plain.isNull(), F.try_variant_get(s["table_id"], "$", "bigint")).otherwise(plain["table_id"].try_cast("bigint")).alias("table_id"),
        *[field(k, F.try_variant_get(s[k], "$", "string")).alias(k) for k in REQUIRED_KEYS[1:]],
        *[F.when(rare(k), _placeholder(s, text, k)).otherwise(plain[k]).alias(k) for k in PLACEHOLDERS],
    ]


def registry_decode(pages: DataFrame) -> DataFrame:
    """One row per valid registry column item, raw values kept.

    Columns: page_no, item_pos, table_id, table_name, column_name,
    column_type, placeholder_1 .. placeholder_5. A placeholder that is not
    text becomes its compact JSON text; an absent one is null.
    """
    items = page_items(pages).where(F.col("problem").isNull())
    return items.select("page_no", F.col("item_pos").cast("int").alias("item_pos"), *ITEM_COLUMNS[2:])


def registry_validate(pages: DataFrame) -> DataFrame:
    """Every rejected page (item_pos null) or item, with its problem.

    Page problems and item problems come out of one parse: each page
    yields its own problem (if any) followed by its items' problems. Pages
    of regular form have none and are left out before.
    """
    parsed = parse_pages(pages.where(~_is_regular()))
    page_row = F.struct(
        F.lit(None).cast("int").alias("item_pos"), F.col("page_problem").alias("problem"), F.lit(None).alias("item")
    )
    per_page = parsed.select("page_no", page_row.alias("p"), F.transform("items", _as_struct).alias("items"))
    item_rows = per_page.select(
        "page_no",
        "p",
        F.posexplode_outer("items").alias("item_pos", "s"),
    )
    rows = item_rows.select(
        "page_no",
        F.explode_outer(
            F.array(
                F.when(F.col("item_pos").isNull() | (F.col("item_pos") == 0), F.col("p")),
                F.when(
                    F.col("item_pos").isNotNull(),
                    F.struct(
                        F.col("item_pos").cast("int").alias("item_pos"),
                        _item_problem(F.col("s")).alias("problem"),
                        F.lit(None).alias("item"),
                    ),
                ),
            )
        ).alias("r"),
    )
    return rows.select("page_no", F.col("r")["item_pos"].alias("item_pos"), F.col("r")["problem"].alias("problem")).where(
        F.col("problem").isNotNull()
    )
