"""Daily weather from landed JSON payloads of a daily-weather web service.

Each landed row is one response: a JSON object whose `daily` member holds
parallel arrays, one entry per day.  Months can be fetched more than once
(revisions) and ranges overlap, so a day is taken whole from the newest
usable payload that covers it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens import schema
from ticketlens.sources.tickets import conform

# Payload array name -> output column, for the seven daily variables.
PAYLOAD_FIELDS = {
    "temperature_2m_max": "temp_max",
    "temperature_2m_min": "temp_min",
    "temperature_2m_mean": "temp_mean",
    "precipitation_sum": "precipitation_sum",
    "rain_sum": "rain_sum",
    "windspeed_10m_max": "windspeed_max",
    "weathercode": "weather_code",
}


def read_weather_raw(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), schema.WEATHER_RAW, ("fetch_id", "payload"))


def _decoded(raw: DataFrame) -> DataFrame:
    v = F.try_parse_json("payload")
    arrays = {"time": F.try_variant_get(v, "$.daily.time", "array<string>")}
    for src in PAYLOAD_FIELDS:
        arrays[src] = F.try_variant_get(v, f"$.daily.{src}", "array<double>")
    sizes = [F.size(a) for a in arrays.values()]
    equal = F.lit(True)
    for s in sizes[1:]:
        equal = equal & (s == sizes[0])
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(F.col("payload").isNull(), F.lit("empty_payload"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(F.greatest(*[a.isNull().cast("int") for a in arrays.values()]) == 1,
              F.lit("missing_daily_arrays"))
        .when(~equal, F.lit("unequal_array_lengths"))
    )
    return raw.select(
        "fetch_id",
        "fetched_at",
        reason.alias("reason"),
        *[a.alias("a_" + k) for k, a in arrays.items()],
    )


def weather_quarantine(raw: DataFrame) -> DataFrame:
    """Unusable payload rows with the first reason found."""
    return _decoded(raw).where(F.col("reason").isNotNull()).select("fetch_id", "fetched_at", "reason")


def parse_weather_payloads(raw: DataFrame, start="2023-01-01", end="2024-12-31") -> DataFrame:
    """One row per date in [start, end], from the newest usable covering payload.

    The newest fetch is chosen per date by (fetched_at, fetch_id), and every
    value of that date comes from it, so a revised fetch replaces the day.
    """
    lo = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    hi = end if isinstance(end, dt.date) else dt.date.fromisoformat(str(end))
    good = _decoded(raw).where(F.col("reason").isNull())
    zipped = F.arrays_zip(*[F.col("a_" + k).alias(k) for k in ["time", *PAYLOAD_FIELDS]])
    days = good.select("fetch_id", "fetched_at", F.inline(zipped)).withColumn(
        "date", F.col("time").try_cast("date")
    )
    days = days.where(F.col("date").between(F.lit(lo), F.lit(hi)))
    value_cols = [F.col(src).alias(dst) for src, dst in PAYLOAD_FIELDS.items()]
    newest = F.max_by(
        F.struct(*value_cols, F.col("fetch_id")), F.struct("fetched_at", "fetch_id")
    )
    out = days.groupBy("date").agg(newest.alias("w")).select("date", "w.*")
    return out.select(
        "date",
        *[F.col(v).cast("double").alias(v) for v in schema.WEATHER_VARIABLES],
        F.col("weather_code").cast("int").alias("weather_code"),
        F.col("fetch_id").cast("long").alias("fetch_id"),
    )


def write_weather_csv(weather_days: DataFrame, path: str) -> None:
    """CSV export with a header row and ISO dates."""
    (
        weather_days.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a weather CSV export back with the declared schema."""
    return (
        spark.read.schema(schema.WEATHER_DAYS)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
