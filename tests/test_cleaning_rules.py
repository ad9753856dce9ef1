"""Worked cases of the cleaning rules on small built listings."""

from decimal import Decimal

import pytest

from rentscope.operators import dedup, enrich, impute, listings, money
from rentscope.plans.cleaning import clean_listings
from rentscope.schemas import LISTINGS, STAGING_LISTINGS

D = Decimal


def _staging(spark, rows):
    full = [dict(id=None, link=None, address=None, title=None, district=None, neighborhood=None,
                 price=None, currency=None, expenses=None, surface_m2=None, bedrooms=None,
                 rooms=None) | r for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in STAGING_LISTINGS) for r in full],
                                 STAGING_LISTINGS)


def _listings(spark, rows):
    names = [f.name for f in LISTINGS]
    full = [{n: None for n in names} | r for r in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], LISTINGS)


GEOGRAPHY = [
    ("Palermo", "Palermo Soho", "Capital Federal", "Palermo", "Comuna 14"),
    ("Almagro", "Almagro Norte", "Capital Federal", "Almagro", "Comuna 5"),
    ("Centro", "Microcentro", "Capital Federal", "Microcentro", "Comuna 1"),
    ("Núñez", "Lomas de Núñez", "Capital Federal", "Nuñez", None),
    ("Nunez", "River", "Capital Federal", "River", None),
    ("Barrio Norte", "Barrio Norte", "Capital Federal", "Barrio Norte", None),
    ("Capital Federal", "Recoleta", "Capital Federal", "Recoleta", "Comuna 2"),
    ("Capital Federal", "Constitución", "Capital Federal", "Constitucion", "Comuna 1"),
    ("Belgrano ", "Belgrano R", "Capital Federal", "Belgrano", "Comuna 13"),
    ("Martínez", "Martínez Este", "San Isidro", "Martinez", None),
    ("Beccar", "Beccar Alto", "San Isidro", "Beccar", None),
    ("Buenos Aires", "San Isidro", "San Isidro", None, None),
    ("Buenos Aires", "Avellaneda", "Avellaneda", None, None),
    ("Wilde", "Wilde Este", "Avellaneda", "Wilde", None),
    ("Partido de Morón", "Morón", "Moron", "Moron", None),
    ("Haedo", "Haedo Norte", "Moron", "Haedo", None),
    ("Ciudadela", "Ciudadela Sur", "Tres de Febrero", "Ciudadela", None),
    ("Olivos", "Olivos Golf", "Vicente Lopez", "Olivos", None),
    ("Villa Ballester", "Chilavert", "General San Martin", "Villa Ballester", None),
    ("La Matanza", "Ramos Mejía", "Ramos Mejia", "La Matanza", None),
    ("Llavallol", "Llavallol", "Lomas de Zamora", "Llavallol", None),
    ("Remedios de Escalada", None, "Lanus", "Remedios De Escalada", None),
    ("Partido de La Matanza", "Ramos Mejía", "La Matanza", "Ramos Mejia", None),
    ("Mart?nez", "Centro", "Mart?nez", "Martinez", None),
    ("Lanús", "", "Lanus", "", None),
    ("Lanús", None, "Lanus", None, None),
    (None, None, None, None, None),
]


def test_geography_state_and_comuna(spark):
    rows = [dict(id=i, district=d, neighborhood=n, price=100, currency="USD", title=f"t{i}")
            for i, (d, n, *_rest) in enumerate(GEOGRAPHY)]
    out = {r["id"]: r for r in clean_listings(_staging(spark, rows)).collect()}
    for i, (_d, _n, city, nb, comuna) in enumerate(GEOGRAPHY):
        r = out[i]
        assert (r["city"], r["neighborhood"], r["comuna"]) == (city, nb, comuna), GEOGRAPHY[i]
        expected_state = "Capital Federal" if city == "Capital Federal" else "Gran Buenos Aires"
        assert r["state"] == expected_state


MONEY = [
    (None, "$", "Any", "deleted"),
    (400000, "USD", "Venta", (D("284.00"), "USD")),
    (390000, "USD", "Venta", "deleted"),
    (70000, "USD", "ALQUILER", (D("50.00"), "USD")),
    (65000, "USD", "Alquiler", "deleted"),
    (70000, "USD", None, "deleted"),
    (30001, "USD", "Any", "deleted"),
    (30000, "USD", "Any", (D("30000.00"), "USD")),
    (40000, None, "Any", (D("40000.00"), None)),
    (900, "EUR", "Any", (D("900.00"), "EUR")),
    (3525, "$", "Any", (D("3.00"), "USD")),
    (650000, "$", "Any", (D("461.00"), "USD")),
]


def test_money_repairs_and_conversion(spark):
    rows = [dict(id=i, price=p, currency=c, title=t, address=f"a{i}", district="Lanus")
            for i, (p, c, t, _e) in enumerate(MONEY)]
    out = {r["id"]: r for r in clean_listings(_staging(spark, rows)).collect()}
    for i, (*_x, expected) in enumerate(MONEY):
        if expected == "deleted":
            assert i not in out, MONEY[i]
        else:
            assert (out[i]["price"], out[i]["currency"]) == expected, MONEY[i]


def test_rejected_rows_complete_the_input(spark):
    rows = [dict(id=i, price=p, currency=c, title=t) for i, (p, c, t, _e) in enumerate(MONEY)]
    geo = listings.standardize_geography(listings.fold_accents(
        listings.load_listings(_staging(spark, rows))))
    rejected = listings.rejected_listings(geo)
    kept = listings.repair_prices(geo)
    assert rejected.count() + kept.count() == len(MONEY)
    reasons = {r["id"]: r["reason"] for r in rejected.collect()}
    assert reasons == {0: "no_price", 2: "sale_price", 4: "sale_price", 5: "sale_price",
                       6: "sale_price"}


def test_expenses_converted_for_every_currency(spark):
    df = _listings(spark, [dict(id=1, currency="EUR", price=D(1), expenses=D(90000)),
                           dict(id=2, currency=None, expenses=D(1410)),
                           dict(id=3, currency="$", expenses=None)])
    out = {r["id"]: r["expenses"] for r in money.convert_to_usd(df).collect()}
    assert out == {1: D("63.83"), 2: D("1.00"), 3: None}


def test_dedup_keeps_lowest_id_and_null_keys_group(spark):
    rows = [dict(id=7, title="Depto Lindo", address="Calle 1", city="X", bedrooms=None),
            dict(id=5, title="depto lindo ", address="Calle 1", city="X", bedrooms=None),
            dict(id=9, title="Otro", address="Calle 2", city="X", bedrooms=None),
            dict(id=8, title="Otro", address="Calle 2", city="X", bedrooms=1)]
    df = _listings(spark, rows)
    assert sorted(r["id"] for r in dedup.dedup_listings(df).collect()) == [5, 8, 9]
    groups = dedup.duplicate_listing_groups(df).collect()
    assert [(g["title_key"], g["n_rows"], g["kept_id"]) for g in groups] == [("depto lindo", 2, 5)]


def test_dedup_is_idempotent_and_leaves_one_exact_copy(spark):
    row = dict(id=1, title="T", address="A", city="C", bedrooms=1, price=D(10))
    df = _listings(spark, [row, row, dict(row, id=None)])
    once = dedup.dedup_listings(df)
    assert once.count() == 1 and once.collect()[0]["id"] is None
    assert sorted(map(tuple, dedup.dedup_listings(once).collect())) == sorted(
        map(tuple, once.collect()))


def test_geography_imputation(spark):
    rows = [dict(id=1, city="C", neighborhood="X", area_m2=D(40)),
            dict(id=2, city="C", neighborhood="X", area_m2=D(50)),
            dict(id=3, city="C", neighborhood="X"),
            dict(id=4, city="C", neighborhood="Y"),
            dict(id=5, city="C", neighborhood="Z", area_m2=D(90)),
            dict(id=6, city=None, area_m2=D(40)),
            dict(id=7, city=None),
            dict(id=8, city="E", neighborhood="W", area_m2=D("40.01")),
            dict(id=9, city="E", neighborhood="W", area_m2=D("40.02")),
            dict(id=10, city="E", neighborhood="W")]
    out = {r["id"]: r["area_m2"] for r in impute.impute_by_geography(_listings(spark, rows)).collect()}
    assert out[3] == D("45.00") and out[4] == D("50.00")
    assert out[7] is None
    assert out[10] == D("40.02")
    assert out[1] == D("40.00") and out[6] == D("40.00")


@pytest.mark.parametrize("area,bin_", [(D(14), D(10)), (D(25), D(30)), (D("44.99"), D(40)),
                                       (D(45), D(50))])
def test_area_bins(spark, area, bin_):
    df = _listings(spark, [dict(id=1, area_m2=area, rooms=2)])
    assert impute.area_bin_medians(df).collect()[0]["area_bin"] == bin_


def test_area_bin_imputation_truncates(spark):
    rows = [dict(id=1, area_m2=D(40), rooms=1), dict(id=2, area_m2=D(41), rooms=2),
            dict(id=3, area_m2=D(42)), dict(id=4, rooms=None)]
    out = {r["id"]: r["rooms"] for r in impute.impute_by_area_bin(_listings(spark, rows)).collect()}
    assert out == {1: 1, 2: 2, 3: 1, 4: None}


def test_imputation_summary_counts_sum_to_rows(spark, data_root):
    import os

    from rentscope.plans import cleaning
    summary = cleaning.imputation_summary_table(spark, os.path.join(data_root, "odd"))
    n = cleaning.dedup_listings_table(spark, os.path.join(data_root, "odd")).count()
    for r in summary.collect():
        assert (r["n_observed"] + r["n_neighborhood"] + r["n_city"] + r["n_area_bin"]
                + r["n_missing"]) == n


def test_address_override_keeps_comuna(spark):
    rows = [dict(id=1, city="Capital Federal", neighborhood="Centro",
                 address="Av. Corrientes 7450"),
            dict(id=2, city="Capital Federal", neighborhood="Centro", address="Larrea 1300 2B"),
            dict(id=3, city="Capital Federal", neighborhood="Centro", address="Calle 9"),
            dict(id=4, city="San Isidro", neighborhood="Centro", address="Larrea 1300")]
    out = {r["id"]: (r["neighborhood"], r["comuna"])
           for r in enrich.enrich_listings(_listings(spark, rows)).collect()}
    assert out == {1: ("San Nicolas", None), 2: ("Recoleta", None), 3: ("Centro", None),
                   4: ("Centro", None)}


def test_fold_accents_is_idempotent(spark):
    df = _listings(spark, [dict(id=1, title="Ático ÁÉÍÓÚ ñ ü à x", city="Lanús",
                                neighborhood="Núñez")])
    once = listings.fold_accents(df)
    r = once.collect()[0]
    assert r["title"] == "atico aeiou ñ ü à x" and r["neighborhood"] == "Nuñez"
    assert listings.fold_accents(once).collect() == once.collect()
