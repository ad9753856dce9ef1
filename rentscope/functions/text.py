"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = " "

# Unicode white space as Python's str.split() and str.strip() see it, written
# as a Java regex class.
WS_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: str | Column) -> Column:
    """Comparison key that ignores case and trailing spaces."""
    return F.lower(F.rtrim(col(c)))


def ci_eq(c: str | Column, value: str) -> Column:
    return ci(c) == F.lit(value.lower())


def ci_in(c: str | Column, values) -> Column:
    return ci(c).isin([v.lower() for v in values])


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding Unicode white space, like Python's str.strip()."""
    return F.regexp_replace(col(c), f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def empty_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c != F.lit(""), c)


def digits_to_long(c: str | Column) -> Column:
    """bigint when the text is one or more ASCII digits that fit, else NULL."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def digits_to_int(c: str | Column) -> Column:
    c = col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def decimal_to_double(c: str | Column) -> Column:
    """double when the text is digits with at most one inner '.', else NULL."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]+(\.[0-9]+)?\z"), c.try_cast("double"))


def before_first_space(c: str | Column) -> Column:
    return F.substring_index(col(c), " ", 1)
