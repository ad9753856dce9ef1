"""Exact grouped medians built from value histograms.

A median of an even count is the mean of the two middle values. Rows are
first reduced to a histogram of (group, measure, value) -> count. That
aggregation combines map-side, so a group holding a large share of all rows
reaches the shuffle as one row per distinct value and map task, not one row
per listing. The middle ranks are then found with a running count over each
group's distinct values, so a task holds at most one group's distinct
values, never its rows.

Several measures share one pass: they are stacked into a long form first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.sources.sinks import materialize

MEASURE = "_measure"
VALUE = "_value"
COUNT = "_count"
MEDIAN = "_median"


def value_histogram(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column],
                    value_type: T.DataType) -> DataFrame:
    """Count of each non-NULL value per group and measure."""
    stacked = F.inline(F.array(*[
        F.struct(F.lit(name).alias(MEASURE), c.cast(value_type).alias(VALUE))
        for name, c in measures.items()
    ]))
    return (df.select(*keys, stacked)
            .where(F.col(VALUE).isNotNull())
            .groupBy(*keys, MEASURE, VALUE)
            .agg(F.count(F.lit(1)).alias(COUNT)))


def rollup_histogram(hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate a histogram to coarser groups (a subset of its keys)."""
    return hist.groupBy(*keys, MEASURE, VALUE).agg(F.sum(COUNT).alias(COUNT))


def medians_from_histogram(hist: DataFrame, keys: Sequence[str], decimal_scale: int | None = None
                           ) -> DataFrame:
    """(keys, measure, median) from a histogram.

    With ``decimal_scale`` the values are decimals and the mean of the two
    middle values is rounded half up to that scale; otherwise it is a double.
    """
    group = [*keys, MEASURE]
    ordered = Window.partitionBy(*group).orderBy(VALUE)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (hist
              .withColumn("_upto", F.sum(COUNT).over(running))
              .withColumn("_n", F.sum(COUNT).over(whole)))
    low_rank = F.floor((F.col("_n") + 1) / 2)
    high_rank = F.floor(F.col("_n") / 2) + 1
    before = F.col("_upto") - F.col(COUNT)

    def holds(rank: Column) -> Column:
        return (before < rank) & (rank <= F.col("_upto"))

    middle = ranked.where(holds(low_rank) | holds(high_rank))
    if decimal_scale is None:
        mid = (F.min(VALUE).cast("double") + F.max(VALUE).cast("double")) / F.lit(2.0)
    else:
        mid = F.round((F.min(VALUE) + F.max(VALUE)) / F.lit(2), decimal_scale)
    return middle.groupBy(*group).agg(mid.alias(MEDIAN))


def widen(medians: DataFrame, keys: Sequence[str], names: Sequence[str],
          value_type: T.DataType) -> DataFrame:
    """One row per group with one column per measure."""
    return medians.groupBy(*keys).agg(*[
        F.max(F.when(F.col(MEASURE) == F.lit(n), F.col(MEDIAN))).cast(value_type).alias(n)
        for n in names if not n.startswith("_")
    ])


def grouped_medians(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column],
                    value_type: T.DataType = T.DoubleType(), decimal_scale: int | None = None,
                    out_type: T.DataType | None = None) -> DataFrame:
    """Exact medians of several measures per group of ``keys``.

    Returns one row per group that has a value in at least one measure; a
    measure without values in a group is NULL. Callers that need every group
    join this to their own group list.
    """
    hist = value_histogram(df, keys, measures, value_type)
    med = medians_from_histogram(hist, keys, decimal_scale)
    return widen(med, keys, list(measures), out_type or value_type)


def with_every_group(measures: Mapping[str, Column]) -> dict:
    """Measures plus a constant one, so that groups with no values still
    appear (with NULL medians). Names starting with '_' are not output."""
    return {"_rows": F.lit(0), **measures}


def approx_grouped_medians(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column],
                           accuracy: int = 10000, count: str | None = None) -> DataFrame:
    """Approximate medians from mergeable quantile sketches, and with ``count`` each group's number of rows.

    ``percentile_approx`` returns an observed value whose rank is within
    n / accuracy of the requested rank; sketches combine map-side, so even a
    group with most of the rows needs no full sort.
    """
    rows = [F.count(F.lit(1)).alias(count)] if count else []
    return df.groupBy(*keys).agg(*rows, *[
        F.percentile_approx(c, 0.5, accuracy).alias(name) for name, c in measures.items()
    ])


def _middle_values(hist: DataFrame, group: Sequence[str], value: str, total: str) -> DataFrame:
    """(group, median) from (group, total, value, count) rows.

    A row with a NULL value stands for values ranked before every non-NULL
    one. The median is NULL when a middle rank falls on such a row.
    """
    ordered = Window.partitionBy(*group).orderBy(F.col(value).asc_nulls_first())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("_upto", F.sum(COUNT).over(running))
    before = F.col("_upto") - F.col(COUNT)
    low_rank = F.floor((F.col(total) + 1) / 2)
    high_rank = F.floor(F.col(total) / 2) + 1

    def holds(rank: Column) -> Column:
        return (before < rank) & (rank <= F.col("_upto"))

    low = F.min(F.when(holds(low_rank), F.col(value)))
    high = F.max(F.when(holds(high_rank), F.col(value)))
    return (ranked.where(holds(low_rank) | holds(high_rank))
            .groupBy(*group)
            .agg(((low + high) / 2.0).alias(MEDIAN)))


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Rows with the columns of a table that has one row per group; NULL keys equal NULL."""
    right = groups.withColumnsRenamed({k: f"_group_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys]
    return rows.join(right, on, how).drop(*[f"_group_{k}" for k in keys])


def bracketed_medians(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column],
                      accuracy: int = 100_000, margin: float | None = None, count: str | None = None) -> DataFrame:
    """Exact medians (as doubles) of several measures per group, for groups of
    any size and any number of distinct values.

    1. One pass brackets the middle ranks of every group and measure with a
       mergeable quantile sketch: ``lo`` and ``hi`` are its quantiles at 0.5 -/+
       2/accuracy, whose rank error is at most n/accuracy, so the true middle values
       lie in [lo, hi]. The brackets are stored, one row per group.
    2. A second pass joins them to the rows and counts the distinct values inside;
       values below ``lo`` collapse into one count and those above ``hi`` are dropped.
       A task therefore sorts about 4n/accuracy values of its group, not n.
    3. A running count over the bracket, offset by the count below it, finds
       the values at the middle ranks.

    Should a bracket ever miss a middle rank, that group alone is counted again
    without one, so the result stays exact.

    One row per group that has a value; with ``count``, one per group, and a column of
    that name with its number of rows. Without keys there is always one row.
    """
    names, group = list(measures), list(keys) or ["_all"]
    margin = 2.0 / accuracy if margin is None else margin
    places = F.array(F.lit(max(0.0, 0.5 - margin)), F.lit(min(1.0, 0.5 + margin)))
    rows = df.select(*keys, *[c.cast("double").alias(n) for n, c in measures.items()])
    brackets = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.struct(F.count(n).alias("n"), F.percentile_approx(n, places, accuracy).alias("ends")).alias(f"_in_{n}") for n in names])
    if not keys:
        rows, brackets = (t.withColumn("_all", F.lit(0)) for t in (rows, brackets))
    brackets = materialize(brackets)
    found = materialize(_medians_inside(rows, brackets, group, names))
    missed = found.where(reduce(or_, [(F.col(f"_in_{n}.n") > 0) & F.col(n).isNull() for n in names]))
    if not missed.isEmpty():
        everything = F.array(F.lit(float("-inf")), F.lit(float("inf")))
        whole = missed.select(*group, "_rows", *[F.struct(F.col(f"_in_{n}.n"), everything.alias("ends")).alias(f"_in_{n}")
                                                 for n in names])
        redone = _medians_inside(join_groups(rows, whole.select(*group), group, "left_semi"), whole, group, names)
        found = join_groups(found, missed.select(*group), group, "left_anti").unionByName(redone)
    if count is None and keys:
        found = found.where(reduce(or_, [F.col(f"_in_{n}.n") > 0 for n in names]))
    return found.select(*keys, *([F.col("_rows").alias(count)] if count else []), *names)


def _medians_inside(rows: DataFrame, brackets: DataFrame, group: Sequence[str], names: Sequence[str]) -> DataFrame:
    """The brackets with each measure's median, NULL where a middle rank lies outside."""
    inside = F.filter(F.array(*[
        F.struct(F.lit(n).alias(MEASURE), F.col(f"_in_{n}.n").alias("_n"), F.col(n).alias("_v"), F.col(f"_in_{n}.ends").alias("_ends"))
        for n in names]), lambda m: m["_v"] <= m["_ends"][1])
    counts = (join_groups(rows, brackets, group, "inner").select(*group, F.inline(inside))
              .withColumn("_v", F.when(F.col("_v") >= F.col("_ends")[0], F.col("_v")))
              .groupBy(*group, MEASURE, "_n", "_v").agg(F.count(F.lit(1)).alias(COUNT)))
    middle = _middle_values(counts, [*group, MEASURE], "_v", "_n")
    return join_groups(brackets, widen(middle, group, names, T.DoubleType()), group)
