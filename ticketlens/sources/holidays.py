"""Holiday calendar from landed per-year JSON arrays of a holiday web service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens import schema
from ticketlens.sources.tickets import conform

_ELEMENT = "array<struct<date:string,localName:string,name:string,global:boolean>>"


def read_holiday_raw(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), schema.HOLIDAY_RAW, ("year", "payload"))


def parse_holiday_payloads(raw: DataFrame, years=(2023, 2024)) -> DataFrame:
    """One row per distinct (date, local_name) over the requested years.

    A year fetched twice yields each holiday once; when copies differ, the
    element from the latest fetch wins.  Two holidays on one date stay two rows.
    """
    elements = F.try_variant_get(F.try_parse_json("payload"), "$", _ELEMENT)
    rows = (
        raw.where(F.col("year").isin([int(y) for y in years]))
        .select("fetch_id", "fetched_at", F.explode(elements).alias("h"))
        .select(
            "fetch_id",
            "fetched_at",
            F.col("h.date").try_cast("date").alias("date"),
            F.col("h.localName").alias("local_name"),
            F.col("h.name").alias("name"),
            F.col("h.global").alias("is_global"),
        )
        .where(F.col("date").isNotNull())
    )
    newest = F.max_by(F.struct("name", "is_global"), F.struct("fetched_at", "fetch_id"))
    return (
        rows.groupBy("date", "local_name")
        .agg(newest.alias("h"))
        .select(
            "date",
            "local_name",
            F.col("h.name").alias("name"),
            F.col("h.is_global").alias("is_global"),
            F.year("date").alias("year"),
        )
    )


def holiday_set(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates: a date with two holidays counts once."""
    return holidays.select("date").distinct()


def write_holidays_csv(holidays: DataFrame, path: str) -> None:
    """CSV export with a header row and ISO dates."""
    (
        holidays.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_holidays_csv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(schema.HOLIDAYS)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
