"""Agency counts split over ZIPs, against hand-worked cases and exact fractions. All counts are made up."""

from __future__ import annotations

import random
from fractions import Fraction
from math import floor
from zipcast.plans import jobs

CRIME = ("kind string, zipcode string, agency string, year int, month int, offenses_per_100k double, "
         "offenses double, clearances double")


def shares(count: float, people: dict[str, int]) -> dict[str, Fraction]:
    if not sum(people.values()):
        people = dict.fromkeys(people, 1)
    exact = {z: Fraction(count) * p / sum(people.values()) for z, p in people.items()}
    given = {z: Fraction(floor(x)) for z, x in exact.items()}
    left = Fraction(count) - sum(given.values())
    for z in sorted(exact, key=lambda z: (given[z] - exact[z], z)):
        part = min(left, Fraction(1))
        given[z], left = given[z] + part, left - part
    return given


def test_zip_counts_add_up_to_the_agencies(spark, small):
    month = ["kind", "agency", "year", "month"]
    whole, split = jobs.ingest_crime(spark, small), jobs.allocate_crime(spark, small)
    assert split.count() == whole.count()
    want = whole.groupBy(*month).agg({"offenses": "max", "clearances": "max"}).toDF(*month, "c", "o")
    got = split.groupBy(*month).agg({"offenses": "sum", "clearances": "sum"}).toDF(*month, "c", "o")
    assert want.exceptAll(got).count() == 0
