"""Reference data of the domain: name aliases, regions, broker routes, thresholds.

These values define results (which spelling becomes which governorate, which
region a governorate belongs to, which broker partition serves a place), so
they are kept here as plain data and passed to operators as parameters.
"""

from __future__ import annotations

# Name aliases applied after trimming spaces and upper-casing, per dataset.
# A value of None means the name is not a governorate and the row is dropped.
_SHARED_ALIASES = {
    "SIWAH": "MATROUH",
    "SHARM EL SHEIKH": "SOUTH SINAI",
    "SHARM _AL-SHAYKH": "SOUTH SINAI",
    "ELWADY_ELGADED": "NEW VALLEY",
    "EL WADI EL GEDID": "NEW VALLEY",
}

NAME_ALIASES: dict[str, dict[str, str | None]] = {
    "weather": {**_SHARED_ALIASES,
                "ALEX": "ALEXANDRIA",
                "SHARKIA": "SHARQIA",
                "GULF OF SUEZ": None},
    "air_pollution": dict(_SHARED_ALIASES),
    "solar_energy": {**_SHARED_ALIASES,
                     "ALEX": "ALEXANDRIA"},
}

DATASETS = ("weather", "air_pollution", "solar_energy")

# Regions of the warehouse's governorate dimension (batch spellings).
# Any other name belongs to region "Other".
REGIONS: dict[str, tuple[str, ...]] = {
    "Greater Cairo": ("CAIRO", "GIZA", "QALYUBIA"),
    "Alexandria and North Coast": ("ALEXANDRIA", "BEHEIRA", "KAFR EL SHEIKH", "MATROUH"),
    "Delta and Canal": ("DAKAHLIA", "SHARQIA", "GHARBIA", "MONUFIA", "DAMIETTA",
                        "PORT SAID", "ISMAILIA", "SUEZ"),
    "Upper Egypt": ("ASWAN", "LUXOR", "QENA", "SOHAG", "ASYUT", "MINYA", "BENI SUEF",
                    "FAYOUM"),
    "Frontier Governorates": ("SOUTH SINAI", "NORTH SINAI", "RED SEA", "NEW VALLEY"),
}
OTHER_REGION = "Other"

# Broker partition of each live-feed governorate (exact, case-sensitive names).
ROUTES: dict[int, tuple[str, ...]] = {
    0: ("Alexandria", "Beheira", "Kafr El Sheikh", "Dakahlia", "Damietta", "Port Said",
        "Gharbia", "Monufia", "Qalyubia"),
    1: ("Cairo", "Giza", "Faiyum", "Beni Suef", "Minya", "Asyut", "Sohag", "Qena", "Helwan"),
    2: ("Luxor", "Aswan", "Red Sea", "South Sinai", "North Sinai", "Ismailia", "Suez",
        "Matruh", "New Valley"),
}
# Labels of the three broker partitions.
ROUTE_LABELS = {0: "Northern Region", 1: "Central Region", 2: "Southern & Border Region"}


def route_map() -> dict[str, int]:
    """Governorate name -> broker partition."""
    return {name: part for part, names in ROUTES.items() for name in names}


# Dashboard colour-band steps (ascending) per reading measure.
BAND_STEPS: dict[str, tuple[float, ...]] = {
    "main_temp": (15, 25, 35),
    "main_humidity": (30, 50, 80),
    "wind_speed": (5, 10, 15),
    "main_pressure": (1010, 1020),
    "visibility": (1000, 5000, 8000),
    "clouds_all": (25, 50, 75),
    "wind_deg": (90, 180, 270),
}

# Alert rule of the extreme-conditions panel.
ALERT_MAX_TEMPERATURE = 40.0
ALERT_MIN_TEMPERATURE = 5.0
ALERT_MAX_WIND_SPEED = 15.0
ALERT_CONDITIONS = ("Rain", "Thunderstorm", "Snow")

# Text limits of the readings table (characters).
TEXT_LIMITS = {
    "governorate": 50,
    "weather_main": 50,
    "base": 50,
    "weather_description": 100,
    "location_name": 100,
    "weather_icon": 10,
    "sys_country": 2,
}

# Calendar range of the date dimension, both ends included.
CALENDAR_START = "1981-01-01"
CALENDAR_END = "2030-12-31"

# Day numbers counted as weekend, with 0 = Sunday ... 6 = Saturday.
WEEKEND_DAYS = (6, 7)

# Quality rules of the live readings over the last six hours.
QUALITY_MIN_GOVERNORATES = 20
QUALITY_MIN_RECORDS = 100
QUALITY_MIN_MEAN_TEMPERATURE = -10.0
QUALITY_MAX_MEAN_TEMPERATURE = 60.0

# Liveness rule: a message in the last 30 seconds and this many partitions.
EXPECTED_PARTITIONS = 3
