"""Typing of the raw text fields of a listing card.

Each function maps raw card text to one typed value with native Spark
expressions; the rules follow how the portal prints prices, expenses, areas,
bedrooms, room counts and the location line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope import profile as P
from rentscope.functions.text import (WS_CLASS, col, decimal_to_double, digits_to_int,
                                      digits_to_long, before_first_space, strip_ws)


def price_value(price_text: str | Column) -> Column:
    """Rent as printed: drop '$', '.', 'USD', take the first token, drop ','.

    A decimal comma is deleted, so '1.200,50' reads as 120050.
    """
    t = F.replace(F.replace(F.replace(col(price_text), F.lit("$"), F.lit("")),
                            F.lit("."), F.lit("")), F.lit("USD"), F.lit(""))
    token = F.regexp_extract(t, f"^{WS_CLASS}*([^{WS_CLASS[1:-1]}]+)", 1)
    return digits_to_long(F.replace(token, F.lit(","), F.lit("")))


def expenses_text_value(expenses_text: str | Column) -> Column:
    """First line, text after the last '$', '.' removed, white space trimmed."""
    first_line = F.substring_index(col(expenses_text), "\n", 1)
    after_dollar = F.substring_index(first_line, "$", -1)
    return strip_ws(F.replace(after_dollar, F.lit("."), F.lit("")))


def expenses_value(expenses_text: str | Column) -> Column:
    return digits_to_long(expenses_text_value(expenses_text))


def area_value(area_text: str | Column) -> Column:
    """Area before the first space, decimal comma read as a point.

    A thousands dot stays a decimal point, so '1.200 m²' reads as 1.2.
    """
    return decimal_to_double(F.translate(before_first_space(area_text), ",", "."))


def bedrooms_value(bedrooms_text: str | Column) -> Column:
    return digits_to_int(before_first_space(bedrooms_text))


def bedrooms_is_fractional(bedrooms_text: str | Column) -> Column:
    """A bedroom count printed with a non-zero fractional part, such as '1.5'."""
    return before_first_space(bedrooms_text).rlike(r"^[0-9]*\.[0-9]*[1-9][0-9]*$")


def rooms_from_title(title: str | Column) -> Column:
    """Rooms read from a headline: digits before 'amb', else a number word, else studio.

    The patterns have no word boundary on purpose: '1.5 ambientes' gives 5
    and 'todos ambientes' gives 2. A number word glued to 'amb' gives NULL.
    """
    t = F.lower(col(title))
    digits = F.regexp_extract(t, f"([0-9]+){WS_CLASS}*amb", 1)
    by_digits = F.when(digits != F.lit(""), digits.try_cast("int"))
    words = "|".join(w for w, _ in P.NUMBER_WORDS)
    word_pattern = f"({words})({WS_CLASS}*)amb"
    word = F.regexp_extract(t, word_pattern, 1)
    gap = F.regexp_extract(t, word_pattern, 2)
    word_map = F.create_map(*[x for w, n in P.NUMBER_WORDS for x in (F.lit(w), F.lit(n))])
    by_word = F.when((word != F.lit("")) & (gap != F.lit("")), F.try_element_at(word_map, word))
    studio = F.when(t.contains(P.STUDIO_KEYWORD), F.lit(1))
    return F.when(t.isNotNull(), F.coalesce(by_digits, F.when(digits == F.lit(""), by_word), studio)
                  .cast("int"))


def split_location(location_text: str | Column, prefix_len: int = P.DEFAULT.location_prefix_len):
    """(barrio, sub_barrio) from a location line after a fixed-length prefix.

    'X, Capital Federal' gives (X, NULL); otherwise (last part, first part).
    """
    rest = F.substring(col(location_text), prefix_len + 1, 1 << 30)
    parts = F.split(rest, ", ")
    first = F.element_at(parts, 1)
    last = F.element_at(parts, -1)
    is_capital = last == F.lit(P.CAPITAL)
    barrio = F.when(is_capital, first).otherwise(last)
    sub_barrio = F.when(~is_capital, first)
    return barrio, sub_barrio
