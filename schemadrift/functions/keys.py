"""Normalization of names and types into comparison keys.

Every key is a native Column expression, so normalization runs inside
whole-stage code generation over tables of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a name: the Unicode white space of
# Python's str.strip(), i.e. U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
# U+200B (zero-width space) is not white space and is kept.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Registry type rules: the first rule whose prefix matches the normalized
# type text replaces the whole text; order matters (VARCHAR2 before VARCHAR).
TYPE_RULES: tuple[tuple[str, str], ...] = (
    ("VARCHAR2", "STRING"),
    ("VARCHAR", "STRING"),
    ("CHAR", "STRING"),
    ("CLOB", "STRING"),
    ("NUMBER", "DECIMAL"),
    ("INTEGER", "INT"),
)

# Extra rule that makes any decimal precision compare equal to NUMBER.
DECIMAL_ANY_PRECISION: tuple[tuple[str, str], ...] = (("DECIMAL", "DECIMAL"),)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (as defined by WHITESPACE) from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def name_key(c: Column | str) -> Column:
    """Strip surrounding white space and upper-case with full case mapping.

    Used for table names, column names and qualified names alike; a null
    name gives null.
    """
    return F.upper(strip_ws(c))


table_key = name_key
column_key = name_key


def type_text(c: Column | str) -> Column:
    """A type in upper case without surrounding white space or any U+0020, sizes kept; null for null."""
    c = _col(c)
    return F.replace(F.upper(strip_ws(c)), F.lit(" "), F.lit(""))


def type_key(c: Column | str, rules: Sequence[tuple[str, str]] = TYPE_RULES) -> Column:
    """Normalize a column type text for comparison.

    Null gives ''. Otherwise strip, upper-case, delete every U+0020 and apply
    the first rule whose prefix matches; other text passes through.
    """
    c = _col(c)
    t = type_text(c)
    out = t
    for prefix, target in reversed(tuple(rules)):
        out = F.when(t.startswith(F.lit(prefix)), F.lit(target)).otherwise(out)
    return F.when(c.isNull(), F.lit("")).otherwise(out)


def type_rule(c: Column | str, rules: Sequence[tuple[str, str]] = TYPE_RULES) -> Column:
    """The prefix of the rule that maps a type text, null when none does."""
    c = _col(c)
    t = type_text(c)
    out = F.lit(None).cast("string")
    for prefix, _ in reversed(tuple(rules)):
        out = F.when(t.startswith(F.lit(prefix)), F.lit(prefix)).otherwise(out)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(out)
