"""Which place suits a purpose: scores over several criteria, and the places worth a look.

Each criterion is scaled to 0 (the worst place) to 1 (the best), and a purpose weighs them.
Weights are a matter of taste, so the result also says which places no other one beats on every
criterion of the purpose: whoever weighs them otherwise finds their best place among these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from nilometer.functions.numbering import global_number
from nilometer.operators.climate import measured
from nilometer.session import store

#: Daily means in degrees Celsius at which people feel well without heating or cooling.
COMFORT = (16.0, 27.0)
#: Measurements without which a place isn't judged: a few days say little about a climate.
LEAST_MEASURED = 30
#: Criteria of a place, and whether more of it is better.
CRITERIA = {"comfortable_days": True, "air_quality_index": False, "irradiance": True,
            "wind_speed": True}
#: What each purpose looks for; the weights of a purpose add up to 1.
PURPOSES = {
    "living": {"comfortable_days": 0.5, "air_quality_index": 0.3, "irradiance": 0.2},
    "solar_power": {"irradiance": 0.8, "air_quality_index": 0.2},
    "wind_power": {"wind_speed": 1.0},
}


def place_profiles(fact_weather: DataFrame, fact_air: DataFrame, fact_solar: DataFrame,
                   dim_gov: DataFrame) -> DataFrame:
    """The criteria of each governorate: share of comfortable days, and the means of air quality
    index, irradiance (W/m2, nights included) and wind speed. NULL where there are fewer than
    ``LEAST_MEASURED`` measurements."""
    def mean(value: Column, name: str) -> Column:
        return F.when(F.count(value) >= LEAST_MEASURED, F.avg(value)).alias(name)

    key = "governorate_key"
    weather = fact_weather.groupBy(key).agg(
        mean(measured("temperature_2m_mean").between(*COMFORT).cast("int"), "comfortable_days"),
        mean(measured("wind_speed_10m_mean"), "wind_speed"))
    air = fact_air.groupBy(key).agg(mean(measured("air_quality_index"), "air_quality_index"))
    solar = fact_solar.groupBy(key).agg(
        mean(measured("all_sky_surface_shortwave_downward"), "irradiance"))
    return (dim_gov.select(key, "governorate_name").join(weather, key, "left")
            .join(air, key, "left").join(solar, key, "left")
            .select("governorate_name", *CRITERIA))


def _unbeaten(values: np.ndarray) -> np.ndarray:
    """Which rows no other row exceeds in every column."""
    kept = np.ones(len(values), bool)
    for i, row in enumerate(values):
        if kept[i]:
            kept &= ~(values < row).all(axis=1)
    return kept


def unbeaten(places: DataFrame, criteria: list[str]) -> DataFrame:
    """The places that no other one exceeds in every criterion.

    Each task drops the places beaten within its own part, so one task compares only what is
    left of all parts.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for batch in batches:
            left = batch if left is None else pd.concat([left, batch])
            left = left[_unbeaten(left[criteria].to_numpy(float))]
        if left is not None:
            yield left

    return (places.mapInPandas(compare, places.schema).repartition(1)
            .mapInPandas(compare, places.schema))


def rank_places(profiles: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Adds score (0 to 1), rank (ties share the smallest) and unbeaten to each place.

    Places lacking a measure that the weights need have NULL in all three. A criterion in which
    all places are equal gives each the full value.
    """
    profiles = store(profiles, "places")
    used = list(weights)
    known = profiles.dropna(subset=used)
    ends = known.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in used for f in (F.min, F.max)]).first()

    def scaled(name: str):
        least, most = ends[f"min_{name}"], ends[f"max_{name}"]
        if least == most:
            return F.lit(1.0)
        worst, best = (least, most) if CRITERIA[name] else (most, least)
        return (F.col(name) - F.lit(worst)) / F.lit(best - worst)

    scales = known.select("governorate_name", *[scaled(c).alias(c) for c in used])
    score = sum(F.col(c) * weight for c, weight in weights.items())
    # Rounded so that equal places stay equal in spite of the order of additions.
    scores = store(scales.withColumn("score", F.round(score, 9)), "place-scores")
    ranked = global_number(scores.select("governorate_name", "score"), [F.desc("score")], "rank",
                           method="rank", materialize=False)
    best = unbeaten(scores, used).select("governorate_name", F.lit(True).alias("best"))
    return (profiles.join(ranked, "governorate_name", "left").join(best, "governorate_name", "left")
            .select(*profiles.columns, "score", F.col("rank").cast("int").alias("rank"),
                    F.when(F.col("score").isNotNull(), F.coalesce("best", F.lit(False)))
                    .alias("unbeaten")))
