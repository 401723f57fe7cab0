"""Level shifts and store holidays on small built rows."""

from __future__ import annotations

from datetime import date, timedelta

from panelcast.operators import enrich


def test_store_holidays_match_places_by_locale(spark):
    shops = spark.createDataFrame([(1, " CAÑAR\t", "Azuay"), (2, "Azuay", "Loja"), (3, None, None)],
                                  "store_nbr long, city string, state string")
    day = date(2020, 5, 1)
    days = spark.createDataFrame(
        [(day, "Holiday", "National", "Nation", "a", False), (day, "Holiday", "Local", "Cañar", "b", False),
         (day + timedelta(1), "Holiday", "Regional", "azuay ", "c", False),
         (day + timedelta(2), "Holiday", "Local", "Canar", "d", False), (day, "Holiday", "National", "Nation", "e", True)],
        "date date, type string, locale string, locale_name string, description string, transferred boolean")
    got = {tuple(r) for r in enrich.store_holidays(shops, days).collect()}
    assert got == {(1, day, 1, 0, 1, 2), (2, day, 1, 0, 0, 1), (3, day, 1, 0, 0, 1), (1, day + timedelta(1), 0, 1, 0, 1)}


def test_holiday_effect_compares_with_usual_neighbours(spark):
    day = date(2020, 5, 15)
    weeks = lambda values: [(7 * i, v) for i, v in values.items()]
    rows = [(1, name, day + timedelta(days), v) for name, values in {
        "both": weeks({-2: 99.0, -1: 10.0, 0: 30.0, 1: 20.0, 2: 99.0}), "one": weeks({0: 5.0, 1: 10.0}), "none": weeks({0: 5.0, 2: 7.0}),
        "null": weeks({0: None, 1: 10.0}), "zero": weeks({0: 4.0, 1: 0.0, -1: None}), "next": weeks({0: 8.0, -1: 4.0, -2: 6.0})}.items()
        for days, v in values]
    sales = spark.createDataFrame(rows, "store_nbr long, family string, date date, sales double")
    off = spark.createDataFrame([(1, day, 0, 1, 1), (2, day, 1, 0, 0)], "store_nbr long, date date, is_national int, is_regional int, is_local int")
    got = {r.family: (r.scope, r.days, r.sales, r.expected, r.lift) for r in enrich.holiday_effect(sales, off).collect()}
    assert got == {"both": ("Regional", 1, 30.0, 15.0, 1.0), "one": ("Regional", 1, 5.0, 10.0, -0.5), "zero": ("Regional", 1, 4.0, 0.0, None),
                   "next": ("Regional", 1, 8.0, 4.0, 1.0)}
    assert enrich.holiday_effect(sales, off.limit(0)).count() == 0
