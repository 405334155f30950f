"""Where two nested type texts differ."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN, CLOSE = "<(", ">)"
STEPS = {"ARRAY": ("ELEMENT",), "MAP": ("KEY", "VALUE")}


def _split(text: str) -> list[str] | None:
    """The parts between a text's outer commas; null where its brackets don't match."""
    parts, start, expected = [], 0, []
    for i, c in enumerate(text):
        if c in OPEN:
            expected.append(CLOSE[OPEN.index(c)])
        elif c in CLOSE:
            if not expected or expected.pop() != c:
                return None
        elif c == "," and not expected:
            parts.append(text[start:i])
            start = i + 1
    return None if expected else [*parts, text[start:]]


def inner_types(text: str) -> tuple[str, dict[str, str]] | None:
    """A nested type's kind and its inner types by name, in order.

    A struct has its fields, an array ``ELEMENT``, a map ``KEY`` and ``VALUE``.
    Null for any other text, for one that is no whole type, and for a struct
    that repeats a field name.
    """
    kind, bracket, rest = text.partition("<")
    if not bracket or not rest.endswith(">") or kind not in ("STRUCT", *STEPS):
        return None
    if rest == ">" and kind == "STRUCT":
        return kind, {}
    parts = _split(rest[:-1])
    if parts is None or "" in parts:
        return None
    if kind in STEPS:
        return (kind, dict(zip(STEPS[kind], parts))) if len(parts) == len(STEPS[kind]) else None
    fields = [part.partition(":")[::2] for part in parts]
    names = dict(fields)
    return (kind, names) if len(names) == len(fields) and all(name and inner for name, inner in fields) else None


def differences(left: str, right: str) -> Iterator[tuple[str, str | None, str | None]]:
    """The innermost places where two types differ: the path, and the texts there.

    The path is empty for the type itself; a text is null where a struct lacks
    the field. Nested types that differ in nothing but the order of their
    fields are one difference.
    """
    pending = [("", left, right)]
    while pending:
        path, a, b = pending.pop()
        one, other = (inner_types(x) if x else None for x in (a, b))
        below = []
        if one and other and one[0] == other[0]:
            names = dict.fromkeys([*one[1], *other[1]])
            below = [(f"{path}.{name}" if path else name, one[1].get(name), other[1].get(name)) for name in names if one[1].get(name) != other[1].get(name)]
        if below:
            pending.extend(reversed(below))
        else:
            yield path, a, b


def _differences(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([[{"path": p, "left": a, "right": b} for p, a, b in differences(*pair)] for pair in zip(left, right)], dtype=object)


def type_differences(left: Column | str, right: Column | str) -> Column:
    """``differences`` of two columns of unequal, upper-case type texts without spaces, as an array.

    Executors need this package, as ``session.ship_package`` gives it to them.
    """
    return F.pandas_udf(_differences, "array<struct<path: string, left: string, right: string>>")(left, right)
