"""Column -> Column functions: name cleaning, classifiers and scalar helpers."""

from nilometer.functions.classify import (aqi_category, humidity_category, is_weekend,
                                          precipitation_category, region_of, season_of,
                                          temperature_category, threshold_band, uv_category)
from nilometer.functions.names import normalize_governorate
from nilometer.functions.scalars import (date_key, full_match, in_int_list, kelvin_to_celsius,
                                         round_half_up, seconds_between, surrogate_key,
                                         timestamp_from_parts)

__all__ = [
    "aqi_category", "uv_category", "temperature_category", "humidity_category",
    "precipitation_category", "region_of", "season_of", "is_weekend", "threshold_band",
    "normalize_governorate", "date_key", "full_match", "in_int_list", "kelvin_to_celsius",
    "round_half_up", "seconds_between", "surrogate_key", "timestamp_from_parts",
]
