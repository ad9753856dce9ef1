"""Loading, text folding, place standardisation and price repair of listings.

These steps are projections and filters only, so Catalyst fuses them into
the scan's code-generated stage and pushes nothing but column pruning down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope import profile as P
from rentscope.functions.text import NBSP, ci, ci_eq, ci_in, col
from rentscope.schemas import LISTING_COLUMNS, MONEY

ACUTE = "áéíóúÁÉÍÓÚ"
PLAIN = "aeiouaeiou"


def _place_spaces(c: str) -> Column:
    # No-break spaces become spaces, then only U+0020 is trimmed at both ends.
    return F.trim(F.replace(F.col(c), F.lit(NBSP), F.lit(" ")))


def load_listings(staging: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Staging rows in the typed listing layout, behind the columns ``within``.

    district becomes city and surface_m2 becomes area_m2; amounts become
    decimal(18,2), and values that do not fit become NULL.
    """
    return staging.select(
        *within, "id", "link", "address", "title",
        _place_spaces("district").alias("city"),
        _place_spaces("neighborhood").alias("neighborhood"),
        F.col("price").try_cast(MONEY).alias("price"),
        "currency",
        F.col("expenses").try_cast(MONEY).alias("expenses"),
        F.round(F.col("surface_m2"), 2).try_cast(MONEY).alias("area_m2"),
        "bedrooms", "rooms",
    )


def fold_text(c: str | Column) -> Column:
    """Acute vowels to plain lower-case vowels and no-break spaces to spaces."""
    return F.translate(col(c), ACUTE + NBSP, PLAIN + " ")


def fold_accents(df: DataFrame) -> DataFrame:
    """Fold title, city and neighbourhood so that the place rules match."""
    return df.withColumns({c: fold_text(c) for c in ("title", "city", "neighborhood")})


def standardized_neighborhood(city: Column, nb: Column, profile: P.Profile = P.DEFAULT) -> Column:
    """The neighbourhood after the ordered place rules, from the original pair."""
    rule = F.when(ci_eq(city, "Almagro") & ci_eq(nb, "Almagro Norte"), F.lit("Almagro"))
    rule = rule.when(ci_eq(city, "Centro") & ci_eq(nb, "Microcentro"), F.lit("Microcentro"))
    rule = rule.when(ci_in(city, profile.neighborhood_from_city), city)
    for name in profile.neighborhood_fixed:
        rule = rule.when(ci_eq(city, name), F.lit(name))
    rule = rule.when(ci(city).like(P.MARTINEZ_PATTERN), F.lit(P.MARTINEZ))
    rule = rule.when(ci_eq(city, P.BUENOS_AIRES) & ci_in(nb, P.BUENOS_AIRES_PARTIDOS),
                     F.lit(None).cast("string"))
    return rule.otherwise(nb)


def standardized_city(city: Column, nb: Column, profile: P.Profile = P.DEFAULT) -> Column:
    """The city after the ordered place rules, from the original pair."""
    prefix = P.PARTIDO_PREFIX
    rule = F.when(F.lit(False), city)
    for cities, target in profile.first_city_rules:
        rule = rule.when(ci_in(city, cities), F.lit(target))
    rule = rule.when(F.startswith(ci(city), F.lit(prefix.lower())),
                  F.regexp_replace(city, "(?i)" + prefix, ""))
    buenos_aires = ci_eq(city, P.BUENOS_AIRES)
    for cities, target in profile.city_rules:
        cond = ci_in(city, cities)
        if target == "San Isidro":
            cond = cond | (buenos_aires & ci_eq(nb, "San Isidro"))
        if target == "Avellaneda":
            cond = cond | (buenos_aires & ci_eq(nb, "Avellaneda"))
        rule = rule.when(cond, F.lit(target))
    return rule.otherwise(city)


def standardize_neighborhood(df: DataFrame) -> DataFrame:
    return df.withColumn("neighborhood",
                         standardized_neighborhood(F.col("city"), F.col("neighborhood")))


def standardize_city(df: DataFrame) -> DataFrame:
    return df.withColumn("city", standardized_city(F.col("city"), F.col("neighborhood")))


def standardize_geography(df: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    """Both place rules in one projection, each reading the original pair."""
    city, nb = F.col("city"), F.col("neighborhood")
    return df.withColumns({
        "neighborhood": standardized_neighborhood(city, nb, profile),
        "city": standardized_city(city, nb, profile),
    })


def relabelled_currency(df: DataFrame, profile: P.Profile = P.DEFAULT) -> Column:
    """'USD' prices that can only be pesos get the peso sign."""
    title_says_rent = F.lower(F.col("title")).contains(profile.rental_keyword.lower())
    price = F.col("price")
    pesos = ci_eq("currency", "USD") & (
        (price > F.lit(profile.usd_relabel_hard))
        | ((price > F.lit(profile.usd_relabel_soft)) & title_says_rent))
    return F.when(pesos, F.lit("$")).otherwise(F.col("currency"))


def _is_sale(profile: P.Profile) -> Column:
    return F.coalesce(ci_eq("currency", "USD") & (F.col("price") > F.lit(profile.max_usd_rent)),
                      F.lit(False))


def repair_prices(df: DataFrame, profile: P.Profile = P.DEFAULT, within: Sequence[str] = ()) -> DataFrame:
    """Drop unpriced and sale listings and blank values known to be wrong.

    A row whose sale test is unknown (NULL currency) stays.
    """
    return (df.where(F.col("price").isNotNull())
            .withColumn("currency", relabelled_currency(df, profile))
            .where(~_is_sale(profile))
            .withColumns({
                "expenses": F.when(~F.coalesce(F.col("id").isin(list(profile.known_bad_expense_ids)),
                                               F.lit(False)), F.col("expenses")),
                "area_m2": F.when(~(F.col("area_m2") < F.lit(profile.min_area_m2)),
                                  F.col("area_m2")),
            })
            .select(*within, *LISTING_COLUMNS))


def rejected_listings(df: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    """The rows repair_prices drops, with the reason, for review."""
    relabelled = df.withColumn("currency", relabelled_currency(df, profile))
    reason = (F.when(F.col("price").isNull(), F.lit("no_price"))
              .when(_is_sale(profile), F.lit("sale_price")))
    return (relabelled.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(*LISTING_COLUMNS, "reason"))
