"""Whether one number type can hold every value of another."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Signed whole numbers by their bits, and binary floating-point numbers by
#: the bits of their fraction, digits before and digits after the decimal point.
WHOLE = {"TINYINT": 8, "SMALLINT": 16, "INT": 32, "INTEGER": 32, "BIGINT": 64}
FLOATING = {"FLOAT": (24, 39, 149), "DOUBLE": (53, 309, 1074)}
DECIMAL = re.compile(r"(?:NUMBER|DECIMAL)\(([0-9]+)(?:,(-?[0-9]+))?\)")
NUMBER_TYPE = rf"^({DECIMAL.pattern}|NUMBER|{'|'.join([*WHOLE, *FLOATING])})$"


@dataclass(frozen=True)
class Numbers:
    """Multiples of 10^-scale up to a largest one, in units of it, or all with a fraction of so many bits."""

    scale: int
    largest: int
    bits: int = 0


def numbers(text: str) -> Numbers | None:
    """The values of a number type with limits; null for any other text."""
    if found := DECIMAL.fullmatch(text):
        return Numbers(int(found[2] or 0), 10 ** int(found[1]) - 1)
    if text in WHOLE:
        return Numbers(0, 2 ** (WHOLE[text] - 1))
    if text in FLOATING:
        bits, before, after = FLOATING[text]
        return Numbers(after, 10 ** (before + after) - 1, bits)
    return None


@lru_cache(100_000)
def fits(left: str, right: str) -> bool:
    """Whether each value of a number type is one of another type, both in upper case without spaces."""
    if right in ("STRING", "NUMBER"):
        return True
    a, b = numbers(left), numbers(right)
    if a is None or b is None:  # only NUMBER has values without limits
        return False
    if a.bits or b.bits:
        if a.bits and b.bits:
            return a.bits <= b.bits
        if a.bits:
            return right not in WHOLE and _within(a, b)
        # A whole number is exact if its odd part fits the fraction; a power of two always does.
        return a.scale <= 0 and (a.largest * 5**-a.scale <= 2**b.bits)
    if left in WHOLE and right in WHOLE:
        return a.largest <= b.largest
    # The largest whole number of a type is one less than its smallest's size.
    return _within(a, Numbers(b.scale, b.largest - (right in WHOLE)))


def _within(a: Numbers, b: Numbers) -> bool:
    """Whether multiples of one unit are multiples of the other and none is too large."""
    return a.scale <= b.scale and a.largest * 10 ** (b.scale - a.scale) <= b.largest


def _fits(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([fits(*pair) for pair in zip(left, right)], dtype=bool)


def number_type_fits(left: Column | str, right: Column | str) -> Column:
    """``fits`` of two columns. Executors need this package, as ``session.ship_package`` gives it to them."""
    return F.pandas_udf(_fits, "boolean")(left, right)
