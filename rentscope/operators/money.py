"""Conversion of peso amounts to dollars at a fixed rate.

Division stays in decimal arithmetic, so rounding halves away from zero is
exact: 3525 pesos give 3 dollars and 650000 give 461.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope import profile as P
from rentscope.functions.text import ci, ci_eq
from rentscope.schemas import MONEY


def convert_to_usd(df: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    """Peso rents to whole dollars; peso and dollar rows marked 'USD'.

    Expenses of every row are divided by the rate, whatever its currency,
    because the portal always prints them in pesos. Rows in another or no
    currency keep their price and currency.
    """
    rate = F.lit(profile.exchange_rate).cast("decimal(10,0)")
    pesos = ci_eq("currency", "$")
    dollar_like = ci("currency").isin("$", "usd")
    return df.withColumns({
        "price": F.when(pesos, F.round(F.col("price") / rate, 0).cast(MONEY))
                  .otherwise(F.col("price")),
        "currency": F.when(dollar_like, F.lit("USD")).otherwise(F.col("currency")),
        "expenses": F.round(F.col("expenses") / rate, 2).cast(MONEY),
    })
