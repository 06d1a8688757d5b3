"""Declared schemas and column lists of every table and message the library reads."""

from __future__ import annotations

from pyspark.sql import types as T

# --- batch: bronze column order as the CSV files carry it -------------------

WEATHER_MEASURES = ("t2m", "t2mdew", "t2mwet", "ts", "t2m_range", "t2m_max", "t2m_min",
                    "qv2m", "rh2m", "prectotcorr", "ps", "ws10m", "ws10m_max", "ws10m_min")
AIR_MEASURES = ("aqi", "co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
SOLAR_MEASURES = ("allsky_sfc_sw_dwn", "clrsky_sfc_sw_dwn", "allsky_sfc_sw_dni",
                  "allsky_sfc_sw_diff", "allsky_sfc_par_tot", "clrsky_sfc_par_tot",
                  "allsky_sfc_uva", "allsky_sfc_uvb", "allsky_sfc_uv_index")
SOLAR_TIME_PARTS = ("year", "mo", "dy", "hr")

# Silver names of the bronze measures, in the same order.
WEATHER_RENAMES = dict(zip(WEATHER_MEASURES, (
    "temperature_2m_mean", "temperature_2m_dew_point", "temperature_2m_wet_bulb",
    "earth_skin_temperature", "temperature_2m_range", "temperature_2m_maximum",
    "temperature_2m_minimum", "specific_humidity_2m", "relative_humidity_2m",
    "precipitation_corrected", "surface_pressure", "wind_speed_10m_mean",
    "wind_speed_10m_maximum", "wind_speed_10m_minimum")))
AIR_RENAMES = dict(zip(AIR_MEASURES, (
    "air_quality_index", "carbon_monoxide", "nitrogen_monoxide", "nitrogen_dioxide",
    "ozone", "sulfur_dioxide", "particulate_matter_2_5", "particulate_matter_10",
    "ammonia")))
SOLAR_RENAMES = dict(zip(SOLAR_MEASURES, (
    "all_sky_surface_shortwave_downward", "clear_sky_surface_shortwave_downward",
    "all_sky_surface_shortwave_direct_normal", "all_sky_surface_shortwave_diffuse",
    "all_sky_surface_par_total", "clear_sky_surface_par_total", "all_sky_surface_uva",
    "all_sky_surface_uvb", "all_sky_surface_uv_index")))


def _doubles(names):
    return [T.StructField(n, T.DoubleType()) for n in names]


BRONZE_WEATHER = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("date", T.DateType())]
    + _doubles(WEATHER_MEASURES)
    + [T.StructField("load_timestamp", T.TimestampNTZType())])
BRONZE_AIR = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("datetime", T.TimestampNTZType())]
    + _doubles(AIR_MEASURES)
    + [T.StructField("load_timestamp", T.TimestampNTZType())])
BRONZE_SOLAR = T.StructType(
    [T.StructField(n, T.IntegerType()) for n in SOLAR_TIME_PARTS]
    + _doubles(SOLAR_MEASURES)
    + [T.StructField("city", T.StringType()),
       T.StructField("load_timestamp", T.TimestampNTZType())])

# --- live side: flat observation fields ------------------------------------

# The 29 flat observation fields in envelope order, with their types.
OBSERVATION_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("coord_lon", T.DoubleType()), ("coord_lat", T.DoubleType()),
    ("weather_id", T.IntegerType()), ("weather_main", T.StringType()),
    ("weather_description", T.StringType()), ("weather_icon", T.StringType()),
    ("base", T.StringType()),
    ("main_temp", T.DoubleType()), ("main_feels_like", T.DoubleType()),
    ("main_temp_min", T.DoubleType()), ("main_temp_max", T.DoubleType()),
    ("main_pressure", T.IntegerType()), ("main_humidity", T.IntegerType()),
    ("main_sea_level", T.IntegerType()), ("main_grnd_level", T.IntegerType()),
    ("visibility", T.IntegerType()),
    ("wind_speed", T.DoubleType()), ("wind_deg", T.IntegerType()),
    ("clouds_all", T.IntegerType()),
    ("dt", T.LongType()),
    ("sys_type", T.IntegerType()), ("sys_id", T.IntegerType()),
    ("sys_country", T.StringType()), ("sys_sunrise", T.LongType()),
    ("sys_sunset", T.LongType()),
    ("timezone", T.IntegerType()), ("id", T.IntegerType()), ("name", T.StringType()),
    ("cod", T.IntegerType()),
)
OBSERVATION_NAMES = tuple(n for n, _ in OBSERVATION_FIELDS)

# Nested API response as the weather service returns it.
API_RESPONSE = T.StructType([
    T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()),
                                         T.StructField("lat", T.DoubleType())])),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()), T.StructField("icon", T.StringType())]))),
    T.StructField("base", T.StringType()),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()), T.StructField("feels_like", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()), T.StructField("temp_max", T.DoubleType()),
        T.StructField("pressure", T.IntegerType()), T.StructField("humidity", T.IntegerType()),
        T.StructField("sea_level", T.IntegerType()),
        T.StructField("grnd_level", T.IntegerType())])),
    T.StructField("visibility", T.IntegerType()),
    T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType()),
                                        T.StructField("deg", T.IntegerType())])),
    T.StructField("clouds", T.StructType([T.StructField("all", T.IntegerType())])),
    T.StructField("dt", T.LongType()),
    T.StructField("sys", T.StructType([
        T.StructField("type", T.IntegerType()), T.StructField("id", T.IntegerType()),
        T.StructField("country", T.StringType()), T.StructField("sunrise", T.LongType()),
        T.StructField("sunset", T.LongType())])),
    T.StructField("timezone", T.IntegerType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("cod", T.IntegerType()),
])

# Broker envelope: header fields and the flat observation with its local time.
ENVELOPE = T.StructType([
    T.StructField("governorate", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("data", T.StructType(
        [T.StructField(n, t) for n, t in OBSERVATION_FIELDS]
        + [T.StructField("recorded_at", T.StringType())])),
])

# Broker record as a stream source delivers it.
BROKER_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])


def _reading_field(name: str) -> str:
    return {"id": "location_id", "name": "location_name"}.get(name, name)


# Stored readings: key (governorate, timestamp), observation fields, three times.
READING_MEASURES = tuple(_reading_field(n) for n in OBSERVATION_NAMES)
READINGS = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("governorate", T.StringType()),
     T.StructField("kafka_partition", T.IntegerType()),
     T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(_reading_field(n), t) for n, t in OBSERVATION_FIELDS]
    + [T.StructField("recorded_at", T.TimestampType()),
       T.StructField("processed_at", T.TimestampType())])
READING_COLUMNS = tuple(f.name for f in READINGS.fields)
