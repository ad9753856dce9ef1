"""Exact grouped medians against Python's statistics.median."""

import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentscope.operators import medians as M


def _expected(rows):
    out = {}
    for g, v in rows:
        if v is not None:
            out.setdefault(g, []).append(v)
    return {g: statistics.median(vs) for g, vs in out.items()}


values = st.one_of(st.none(), st.integers(-50, 50).map(float),
                   st.floats(-1e6, 1e6, allow_nan=False))
groups = st.sampled_from([None, "a", "b", "c"])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(groups, values), max_size=60))
def test_bracketed_medians_match_statistics(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["v"] for r in M.bracketed_medians(df, ["g"], {"v": F.col("v")}).collect()}
    assert got == pytest.approx(_expected(rows))


@pytest.mark.parametrize("margin", [None, 0.0])
def test_bracket_misses_fall_back_to_exact(spark, margin):
    random.seed(7)
    rows = [("g", random.random()) for _ in range(3000)] + [("h", 1.0), ("h", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    # A coarse sketch with no margin misses the middle ranks; those groups are redone.
    got = {r["g"]: r["v"] for r in M.bracketed_medians(
        df, ["g"], {"v": F.col("v")}, accuracy=10, margin=margin).collect()}
    assert got == _expected(rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(groups, st.one_of(st.none(), st.integers(0, 9).map(float))),
                max_size=60))
def test_histogram_medians_match_statistics(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["v"] for r in M.grouped_medians(df, ["g"], {"v": F.col("v")}).collect()}
    assert got == pytest.approx(_expected(rows))


def test_global_median_of_empty_input(spark):
    df = spark.createDataFrame([], "v double")
    assert M.bracketed_medians(df, [], {"v": F.col("v")}).collect()[0]["v"] is None
