"""Typing of raw card text: worked cases, including the deliberate oddities."""

import pytest
from pyspark.sql import functions as F

from rentscope.functions import fields, text


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr(F.col("t")).alias("v")).collect()[0]["v"]


@pytest.mark.parametrize("title,rooms", [
    ("Depto 3 ambientes", 3), ("2amb", 2), ("Dos Ambientes", 2), ("Monoambiente", 1),
    ("Monoambiente divisible en 2 amb", 2), ("dos ambientes, antes 3 amb", 3),
    ("1.5 ambientes", 5), ("Todos ambientes al frente", 2), ("dosambientes", None),
    ("Un ambiente", None), ("mono ambiente", None), ("Tres ambientes", 3),
    ("DIEZ AMB", 10), ("", None), (None, None), ("Casa con patio", None),
])
def test_rooms_from_title(spark, title, rooms):
    assert _one(spark, fields.rooms_from_title, title) == rooms


@pytest.mark.parametrize("text,price", [
    ("$ 650.000 + $ 90.000 expensas", 650000), ("USD 1.200", 1200), ("$ 1.200,50", 120050),
    ("Consultar precio", None), ("U$S 500", None), ("$", None), (None, None),
    ("\n  $ 1.365.000\n  + $ 73.000\n  expensas", 1365000), ("USD 900", 900),
])
def test_price_value(spark, text, price):
    assert _one(spark, fields.price_value, text) == price


@pytest.mark.parametrize("text,expenses", [
    ("+ $ 90.000\nexpensas", 90000), ("+ $ 90.000 expensas", None), ("+ $ 73.000\n  expensas", 73000),
    ("90.000", 90000), (None, None), ("+ $ abc\n", None),
])
def test_expenses_value(spark, text, expenses):
    assert _one(spark, fields.expenses_value, text) == expenses


@pytest.mark.parametrize("text,area", [
    ("45 m² cubie.", 45.0), ("43,5 m²", 43.5), ("1.200 m²", 1.2), ("45m²", None),
    ("9 m²", 9.0), (None, None), ("1.200,5 m²", None),
])
def test_area_value(spark, text, area):
    assert _one(spark, fields.area_value, text) == area


@pytest.mark.parametrize("text,bedrooms", [
    ("2 dorm.", 2), ("Monoam.", None), ("1.5 dorm.", None), (None, None),
])
def test_bedrooms_value(spark, text, bedrooms):
    assert _one(spark, fields.bedrooms_value, text) == bedrooms


@pytest.mark.parametrize("text,expected", [
    ("Departamento en Alquiler en Recoleta, Capital Federal", ("Recoleta", None)),
    ("Departamento en Alquiler en Olivos, Vicente López", ("Vicente López", "Olivos")),
    ("Departamento en Alquiler en Wilde", ("Wilde", "Wilde")),
    ("Departamento en Alquiler en A, B, C", ("C", "A")),
    # A shorter prefix shifts the cut into the place name.
    ("PH en Alquiler en Villa Urquiza, Villa Urquiza", ("Villa Urquiza", "iza")),
    ("short", ("", "")),
    (None, (None, None)),
])
def test_split_location(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    b, s = fields.split_location(F.col("t"))
    row = df.select(b.alias("b"), s.alias("s")).collect()[0]
    assert (row["b"], row["s"]) == expected


def _split_model(text, n=28):
    """Plain Python statement of the location rule."""
    if text is None:
        return (None, None)
    parts = text[n:].split(", ")
    if parts[-1] == "Capital Federal":
        return (parts[0], None)
    return (parts[-1], parts[0])


def test_split_location_matches_model(spark):
    texts = ["Departamento en Alquiler en Núñez, Capital Federal", "x" * 28,
             "Departamento en Alquiler en , Lanús", "Departamento en Alquiler en Capital Federal",
             "Departamento en Alquiler en a, , b", "Departamento en Alquiler en Mart?nez, Centro"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    b, s = fields.split_location(F.col("t"))
    got = [(r["b"], r["s"]) for r in df.select(b.alias("b"), s.alias("s")).collect()]
    assert got == [_split_model(t) for t in texts]


@pytest.mark.parametrize("text,fractional", [
    ("1.5 dorm.", True), (".5 dorm.", True), ("1.0 dorm.", False), ("2 dorm.", False),
    ("Monoam.", False), ("1.50", True),
])
def test_fractional_bedrooms(spark, text, fractional):
    assert _one(spark, fields.bedrooms_is_fractional, text) is fractional


def test_a_final_newline_is_no_part_of_a_number(spark):
    assert _one(spark, lambda c: text.digits_to_int(c), "2\n") is None
    assert _one(spark, lambda c: text.decimal_to_double(c), "2.5\n") is None
