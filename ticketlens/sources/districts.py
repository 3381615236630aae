"""District dimension with its three parent territory levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens import schema
from ticketlens.sources.tickets import conform

DISTRICT_COLUMNS = [
    "district_id",
    "district_name",
    "planning_area",
    "admin_region_id",
    "admin_region",
    "subprefecture",
    "area_m2",
]


def load_districts(spark: SparkSession, path: str, geometry: bool = False) -> DataFrame:
    """Districts as stored; the (large) boundary geometry is pruned unless asked for.

    Selecting only the needed columns lets the Parquet reader skip the WKT
    column chunks entirely.
    """
    df = conform(spark.read.parquet(path), schema.DISTRICTS, ("district_id",))
    cols = DISTRICT_COLUMNS + (["geometry_wkt"] if geometry else [])
    return df.select(*cols)
