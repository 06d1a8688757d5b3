"""Places ranked for a purpose, on profiles made up for the test."""

from __future__ import annotations

import itertools
import random

import pytest

from nilometer.operators import decision

PROFILE = "governorate_name string, " + ", ".join(f"{c} double" for c in decision.CRITERIA)


def test_ranking_worked_by_hand(spark):
    places = spark.createDataFrame([
        # comfortable days, air quality index (less is better), irradiance, wind speed
        ("Aswan", 0.2, 2.0, 300.0, 4.0),     # scaled 0, 1, 1: 0.5
        ("Cairo", 0.4, 4.0, 200.0, 3.0),     # scaled 0.5, 0, 0: 0.25
        ("Giza", 0.4, 4.0, 200.0, 9.0),      # the same
        ("Matrouh", 0.6, 3.0, 250.0, 8.0),   # scaled 1, 0.5, 0.5: 0.75
        ("Luxor", None, 1.0, 900.0, 1.0)], PROFILE)
    got = {r["governorate_name"]: (r["score"], r["rank"], r["unbeaten"])
           for r in decision.rank_places(places, decision.PURPOSES["living"]).collect()}
    assert got == {"Matrouh": (0.75, 1, True), "Aswan": (0.5, 2, True), "Cairo": (0.25, 3, False),
                   "Giza": (0.25, 3, False), "Luxor": (None, None, None)}


def test_unbeaten_places_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    rows = [(f"place {i}", *[float(rng.randint(0, 12)) for _ in range(4)]) for i in range(400)]
    places = spark.createDataFrame(rows, PROFILE).repartition(7)
    names = list(decision.CRITERIA)[:3]
    got = {r[0] for r in decision.unbeaten(places, names).collect()}
    beaten = {a[0] for a, b in itertools.permutations(rows, 2)
              if all(x < y for x, y in zip(a[1:4], b[1:4]))}
    assert got == {row[0] for row in rows} - beaten


@pytest.mark.parametrize("purpose", decision.PURPOSES)
def test_places_without_differences_and_without_rows(spark, purpose):
    weights = decision.PURPOSES[purpose]
    assert sum(weights.values()) == pytest.approx(1)
    same = spark.createDataFrame([(n, 0.5, 2.0, 200.0, 3.0) for n in "ab"], PROFILE)
    assert [(r["score"], r["rank"], r["unbeaten"]) for r in
            decision.rank_places(same, weights).collect()] == [(1.0, 1, True)] * 2
    assert decision.rank_places(same.limit(0), weights).collect() == []


def test_profiles_need_enough_measurements(spark):
    def fact(measures, days):
        return spark.range(days).selectExpr("1L AS governorate_key", *measures)

    places = spark.createDataFrame([(1, "Cairo"), (2, "Giza")],
                                   "governorate_key long, governorate_name string")
    got = decision.place_profiles(
        fact(["if(id < 10, 20.0D, if(id < 40, 35.0D, -999.0D)) AS temperature_2m_mean",
              "4.0D AS wind_speed_10m_mean"], 60),
        fact(["if(id < 29, 2, -999) AS air_quality_index"], 60),
        fact(["300.0D AS all_sky_surface_shortwave_downward"], 30), places)
    assert sorted(map(tuple, got.collect())) == [("Cairo", 0.25, None, 300.0, 4.0),
                                                 ("Giza", None, None, None, None)]
