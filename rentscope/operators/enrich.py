"""State and comuna labels and the address corrections of the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope import profile as P
from rentscope.functions.text import ci, ci_eq


def assign_state(df: DataFrame) -> DataFrame:
    """'Capital Federal' for the capital; every other city, NULL included, is GBA."""
    return df.withColumn(
        "state", F.when(F.coalesce(ci_eq("city", P.CAPITAL), F.lit(False)), F.lit(P.CAPITAL))
                  .otherwise(F.lit(P.SUBURBS)))


def comuna_lookup(profile: P.Profile = P.DEFAULT):
    """Map literal from lower-case neighbourhood name to comuna."""
    pairs = [x for comuna, names in profile.comunas for n in names for x in (F.lit(n.lower()),
                                                                          F.lit(comuna))]
    return F.create_map(*pairs)


def assign_comuna(df: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    """The comuna of capital rows by neighbourhood; NULL elsewhere."""
    return df.withColumn(
        "comuna", F.when(ci_eq("city", P.CAPITAL),
                         F.try_element_at(comuna_lookup(profile), ci("neighborhood"))))


def override_by_address(df: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    """Capital rows filed under 'Centro' whose address names a known building.

    The first matching substring, ignoring case, sets the neighbourhood; the
    comuna is not recomputed.
    """
    address = F.lower(F.col("address"))
    target = F.when(F.lit(False), F.lit(""))
    for pattern, name in profile.address_overrides:
        target = target.when(address.contains(pattern.lower()), F.lit(name))
    eligible = ci_eq("city", P.CAPITAL) & ci_eq("neighborhood", P.CENTRO)
    return df.withColumn("neighborhood",
                         F.when(eligible & target.isNotNull(), target)
                          .otherwise(F.col("neighborhood")))


def enrich_listings(df: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    return override_by_address(assign_comuna(assign_state(df), profile), profile)
