"""Declared schemas of the input tables and of the derived weather table."""

from __future__ import annotations

from pyspark.sql import types as T

TICKETS = T.StructType(
    [
        T.StructField("ticket_id", T.StringType()),
        T.StructField("opened_at", T.TimestampNTZType()),
        T.StructField("closed_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("partition_date", T.DateType()),
        T.StructField("type", T.StringType()),
        T.StructField("subtype", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("agency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("district_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("address", T.StringType()),
    ]
)
TICKETS_REQUIRED = ("ticket_id", "opened_at", "partition_date")
TICKET_COLUMNS = [f.name for f in TICKETS.fields]

DISTRICTS = T.StructType(
    [
        T.StructField("district_id", T.StringType()),
        T.StructField("district_name", T.StringType()),
        T.StructField("planning_area", T.StringType()),
        T.StructField("admin_region_id", T.StringType()),
        T.StructField("admin_region", T.StringType()),
        T.StructField("subprefecture", T.StringType()),
        T.StructField("area_m2", T.DoubleType()),
        T.StructField("geometry_wkt", T.StringType()),
    ]
)

WEATHER_RAW = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("request_latitude", T.DoubleType()),
        T.StructField("request_longitude", T.DoubleType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

HOLIDAY_RAW = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Daily weather variables used as features, in report order.
WEATHER_VARIABLES = [
    "temp_max",
    "temp_min",
    "temp_mean",
    "precipitation_sum",
    "rain_sum",
    "windspeed_max",
]

WEATHER_DAYS = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(v, T.DoubleType()) for v in WEATHER_VARIABLES]
    + [T.StructField("weather_code", T.IntegerType()), T.StructField("fetch_id", T.LongType())]
)

HOLIDAYS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("local_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_global", T.BooleanType()),
        T.StructField("year", T.IntegerType()),
    ]
)
