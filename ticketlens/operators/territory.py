"""Territory: district lookups, volumes, density, maps and location filters.

The district dimension is a fixed list of city districts (158 rows), so it is
always broadcast; ticket-level work is aggregated to the district grain
before any further join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.cleaning import CLUSTER_BOX, HEAT_BOX, in_box
from ticketlens.operators.demand import top_types

TERRITORY_COLUMNS = ["district_name", "planning_area", "admin_region_id", "admin_region",
                     "subprefecture"]

# Level -> how many of the busiest territories are kept (None keeps all).
VOLUME_LEVELS = {"district_name": 20, "planning_area": None, "admin_region": 15}


def tickets_with_territory(clean: DataFrame, districts: DataFrame) -> DataFrame:
    """Left broadcast join adding the district name and parent levels."""
    d = F.broadcast(districts.select("district_id", *TERRITORY_COLUMNS))
    return clean.select("ticket_id", "district_id").join(d, "district_id", "left").select(
        "ticket_id", "district_id", *TERRITORY_COLUMNS
    )


def territory_volume(clean: DataFrame, districts: DataFrame,
                     levels: dict | None = None) -> DataFrame:
    """Ticket counts at several territory levels, busiest first.

    Tickets are counted per district id first (one partial aggregate over the
    ticket table); the per-level counts are then rolled up from that small
    table, so the ticket table is scanned once for all levels.
    """
    levels = levels or VOLUME_LEVELS
    per_district = clean.groupBy("district_id").agg(F.count(F.lit(1)).alias("n"))
    d = F.broadcast(districts.select("district_id", *levels.keys()))
    joined = per_district.join(d, "district_id", "left")
    parts = []
    for level, limit in levels.items():
        g = (
            joined.where(F.col(level).isNotNull())
            .groupBy(F.col(level).alias("territory"))
            .agg(F.sum("n").alias("n_tickets"))
        )
        w = Window.orderBy(F.col("n_tickets").desc(), F.col("territory").asc())
        total = F.sum("n_tickets").over(Window.partitionBy())
        g = g.select(
            F.lit(level).alias("level"),
            "territory",
            F.row_number().over(w).cast("int").alias("rank"),
            F.col("n_tickets").cast("long").alias("n_tickets"),
            (F.col("n_tickets") / total).alias("share"),
        )
        if limit is not None:
            g = g.where(F.col("rank") <= limit)
        parts.append(g)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def area_type_mix(clean: DataFrame, districts: DataFrame, k: int = 5) -> DataFrame:
    """Planning area x top-k type counts, zero-filled."""
    top = F.broadcast(top_types(clean, k).select("type"))
    areas = F.broadcast(districts.select("district_id", "planning_area"))
    counts = (
        clean.join(top, "type", "left_semi")
        .groupBy("district_id", "type")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(areas, "district_id")
        .where(F.col("planning_area").isNotNull())
        .groupBy("planning_area", "type")
        .agg(F.sum("n").alias("n_tickets"))
    )
    grid = counts.select("planning_area").distinct().crossJoin(top)
    return grid.join(counts, ["planning_area", "type"], "left").select(
        "planning_area", "type", F.coalesce("n_tickets", F.lit(0)).cast("long").alias("n_tickets")
    )


def territory_density(clean: DataFrame, districts: DataFrame) -> DataFrame:
    """Tickets per km^2 per planning area; area summed on the dimension first."""
    area = districts.groupBy("planning_area").agg((F.sum("area_m2") / 1e6).alias("area_km2"))
    per_district = clean.groupBy("district_id").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        per_district.join(F.broadcast(districts.select("district_id", "planning_area")),
                          "district_id")
        .where(F.col("planning_area").isNotNull())
        .groupBy("planning_area")
        .agg(F.sum("n").cast("long").alias("n_tickets"))
    )
    return counts.join(area, "planning_area", "left").select(
        "planning_area",
        "n_tickets",
        "area_km2",
        F.when(F.col("area_km2") != 0, F.col("n_tickets") / F.col("area_km2")).alias("density"),
    )


def concentration_ratio(volume: DataFrame) -> DataFrame:
    """Largest over smallest count among the busiest districts (0 when none)."""
    d = volume.where(F.col("level") == "district_name")
    agg = d.agg(
        F.count(F.lit(1)).alias("n_districts"),
        F.max("n_tickets").alias("mx"),
        F.min("n_tickets").alias("mn"),
    )
    return agg.select(
        F.col("n_districts").cast("long").alias("n_districts"),
        F.coalesce("mx", F.lit(0)).cast("long").alias("max_tickets"),
        F.coalesce("mn", F.lit(0)).cast("long").alias("min_tickets"),
        F.coalesce(F.try_divide(F.col("mx"), F.col("mn")), F.lit(0.0)).cast("double").alias(
            "ratio"
        ),
    )


def district_choropleth(clean: DataFrame, districts_with_geometry: DataFrame,
                        bins: int = 6) -> DataFrame:
    """Ticket count per district with an equal-width class (1..bins)."""
    per_district = clean.groupBy("district_id").agg(F.count(F.lit(1)).alias("n"))
    d = districts_with_geometry.select("district_id", "district_name", "geometry_wkt")
    counts = d.join(per_district, "district_id", "left").withColumn(
        "n_tickets", F.coalesce("n", F.lit(0)).cast("long")
    )
    rng = counts.agg(F.min("n_tickets").alias("lo"), F.max("n_tickets").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / float(bins)
    cls = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor((F.col("n_tickets") - F.col("lo")) / width) + 1)
    )
    return counts.crossJoin(F.broadcast(rng)).select(
        "district_id", "district_name", "n_tickets", cls.cast("int").alias("class"), "geometry_wkt"
    )


def clustering_box_points(clean: DataFrame) -> DataFrame:
    """Locations strictly inside the clustering box."""
    return clean.where(in_box(CLUSTER_BOX, closed=False)).select("ticket_id", "latitude",
                                                                  "longitude")


def heat_grid(clean: DataFrame, cell: float = 0.01) -> DataFrame:
    """Point counts per grid cell inside the (closed) city box."""
    pts = clean.where(in_box(HEAT_BOX, closed=True))
    return pts.groupBy(
        F.floor(F.col("latitude") / F.lit(float(cell))).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") / F.lit(float(cell))).cast("long").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("n_points"))
