"""Ingestion, cleaning, territory and location queries over the ticket export."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens import schema, storage
from ticketlens.functions.text import trim_code
from ticketlens.operators import cleaning, repeats, territory
from ticketlens.operators.clusters import spatial_clusters as _spatial_clusters
from ticketlens.operators.sampling import sample_n
from ticketlens.plans.inputs import TicketData, with_inputs
from ticketlens.sources import (
    extract_tickets_range as _extract,
    holidays as holiday_source,
    weather as weather_source,
)
from ticketlens.sources.state_table import StateTable


def ticket_table(spark: SparkSession, data_dir: str) -> StateTable:
    """The stored current-state table of a folder's export."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return StateTable(spark, storage.work_path(spark, "state", tag), schema.TICKETS)


def merge_ticket_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state: one row per ticket, the newest exported version.

    The export is upserted into a stored table, which later sessions read as
    it is; it is merged again only when the export's files have changed.
    """
    table, data = ticket_table(spark, data_dir), TicketData.of(spark, data_dir)
    now = storage.stamp(spark, data.path("tickets"))
    if table.manifest()["source"] != now:
        table.merge(data.versions, source=now)
    return table.read()


def repeat_requests(spark: SparkSession, data_dir: str, radius: float = 100.0) -> DataFrame:
    """Tickets that report a problem within `radius` metres whose ticket is still open."""
    return repeats.repeat_requests(TicketData.of(spark, data_dir).clean, radius)


def extract_tickets_range(spark: SparkSession, data_dir: str, start: str = "2023-01-01",
                          end: str = "2024-12-31") -> DataFrame:
    """Cached, partition-pruned extract of the export for [start, end]."""
    return _extract(spark, f"{data_dir.rstrip('/')}/tickets.parquet", start, end)


def normalize_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return TicketData.of(spark, data_dir).clean


def ticket_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule failures per ticket; failing tickets and a report are written out."""
    data = TicketData.of(spark, data_dir)
    flags = data.keep(cleaning.ticket_quality_flags(data.versions, data.districts))
    cleaning.write_quality_outputs(flags, data.current, storage.fresh_path(spark, "quality"))
    return flags


def parse_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated weather days; unusable payloads quarantined, a CSV export written."""
    data = TicketData.of(spark, data_dir)
    root = storage.fresh_path(spark, "weather")
    weather_source.weather_quarantine(data.weather_raw).write.mode("overwrite").parquet(
        f"{root}/quarantine")
    data.weather.write.mode("overwrite").parquet(f"{root}/weather_days")
    weather_source.write_weather_csv(data.weather, f"{root}/weather_days_csv")
    return data.weather


def parse_holiday_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TicketData.of(spark, data_dir)
    root = storage.fresh_path(spark, "holidays")
    hol = data.keep(data.holidays)
    hol.write.mode("overwrite").parquet(f"{root}/holidays")
    holiday_source.write_holidays_csv(hol, f"{root}/holidays_csv")
    return hol


def load_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TicketData.of(spark, data_dir).districts


def ticket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.ticket_profile(TicketData.of(spark, data_dir).clean)


def approx_type_quantiles(spark: SparkSession, data_dir: str,
                          levels=(0.05, 0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """Approximate quantiles of each type's daily volume (percentile sketch, 1% accuracy)."""
    clean = TicketData.of(spark, data_dir).clean
    daily = clean.where(F.col("type").isNotNull()).groupBy("type", "partition_date").agg(
        F.count(F.lit(1)).alias("n"))
    q = daily.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.percentile_approx("n", list(levels), 10_000).alias("vals"),
    )
    return q.select(
        "type", F.posexplode("vals").alias("i", "value"), "n_days"
    ).select(
        "type",
        F.element_at(F.array(*[F.lit(float(x)) for x in levels]), F.col("i") + 1).alias("q"),
        "n_days", F.col("value").cast("long").alias("value"),
    )


def approx_district_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tickets per district and month over raw versions (HLL++)."""
    versions = TicketData.of(spark, data_dir).versions
    district = F.coalesce(trim_code("district_id"), F.lit("unknown"))
    month = F.trunc("partition_date", "month")
    agg = versions.groupBy(district.alias("district"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("ticket_id", 0.01).alias("approx_tickets"),
    )
    return agg.select("district", "month", "n_rows",
                      F.greatest(F.col("approx_tickets"), F.lit(1)).cast("long").alias(
                          "approx_tickets"))


def tickets_with_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TicketData.of(spark, data_dir)
    return territory.tickets_with_territory(data.clean, data.districts)


def territory_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TicketData.of(spark, data_dir)
    return territory.territory_volume(data.clean, data.districts)


def area_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TicketData.of(spark, data_dir)
    return territory.area_type_mix(data.clean, data.districts)


def territory_density(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TicketData.of(spark, data_dir)
    return territory.territory_density(data.clean, data.districts)


def concentration_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TicketData.of(spark, data_dir)
    return territory.concentration_ratio(territory.territory_volume(data.clean, data.districts))


def clustering_box_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return territory.clustering_box_points(TicketData.of(spark, data_dir).clean)


def sample_tickets(spark: SparkSession, data_dir: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    pts = territory.clustering_box_points(TicketData.of(spark, data_dir).clean)
    return sample_n(pts, n, seed)


def spatial_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """K-means on standardized coordinates; assignments and centres are written out."""
    pts = territory.clustering_box_points(TicketData.of(spark, data_dir).clean)
    summary, _ = _spatial_clusters(pts, k=k, out_root=storage.fresh_path(spark, "clusters"))
    return summary


def heat_grid(spark: SparkSession, data_dir: str, cell: float = 0.01) -> DataFrame:
    return territory.heat_grid(TicketData.of(spark, data_dir).clean, cell)


def district_choropleth(spark: SparkSession, data_dir: str, bins: int = 6) -> DataFrame:
    data = TicketData.of(spark, data_dir)
    return territory.district_choropleth(data.clean, data.districts_with_geometry, bins)


# Reference SQL (DuckDB) stating what the queries above return.
MERGE_TICKET_VERSIONS_SQL = with_inputs("SELECT * FROM current_tickets")

NORMALIZE_TICKETS_SQL = with_inputs("SELECT * FROM clean")

PARSE_WEATHER_PAYLOADS_SQL = with_inputs("SELECT * FROM weather")

LOAD_DISTRICTS_SQL = """
SELECT district_id, district_name, planning_area, admin_region_id, admin_region, subprefecture,
       area_m2
FROM districts
"""

TICKET_PROFILE_SQL = with_inputs("""
SELECT count(*) AS n_tickets, min(partition_date) AS first_day, max(partition_date) AS last_day,
       count_if(latitude IS NULL) / count(*) AS missing_lat_share,
       count_if(latitude > -23.1 AND latitude < -22.7 AND longitude > -43.8
                AND longitude < -43.1) / count(*) AS valid_point_share,
       count(DISTINCT type) AS n_types, count(DISTINCT subtype) AS n_subtypes
FROM clean
""")

TICKETS_WITH_TERRITORY_SQL = with_inputs("""
SELECT c.ticket_id, c.district_id, d.district_name, d.planning_area, d.admin_region_id,
       d.admin_region, d.subprefecture
FROM clean c LEFT JOIN districts d ON c.district_id = d.district_id
""")

TERRITORY_VOLUME_SQL = with_inputs("""
, t AS (SELECT d.* FROM clean c JOIN districts d ON c.district_id = d.district_id),
lv AS (
  SELECT 'district_name' AS level, district_name AS territory, count(*) AS n, 20 AS lim
  FROM t WHERE district_name IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'planning_area', planning_area, count(*), 1000000 FROM t
  WHERE planning_area IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'admin_region', admin_region, count(*), 15 FROM t WHERE admin_region IS NOT NULL
  GROUP BY 2)
SELECT level, territory, rank, n AS n_tickets, share FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY level ORDER BY n DESC, territory) AS INTEGER)
              AS rank,
         n / sum(n) OVER (PARTITION BY level) AS share
  FROM lv)
WHERE rank <= lim
""")

TERRITORY_DENSITY_SQL = with_inputs("""
, area AS (SELECT planning_area, sum(area_m2) / 1e6 AS area_km2 FROM districts GROUP BY 1),
n AS (SELECT d.planning_area, count(*) AS n_tickets FROM clean c
      JOIN districts d ON c.district_id = d.district_id
      WHERE d.planning_area IS NOT NULL GROUP BY 1)
SELECT n.planning_area, n.n_tickets, area.area_km2,
       CASE WHEN area.area_km2 <> 0 THEN n.n_tickets / area.area_km2 END AS density
FROM n LEFT JOIN area USING (planning_area)
""")

CLUSTERING_BOX_POINTS_SQL = with_inputs("""
SELECT ticket_id, latitude, longitude FROM clean
WHERE latitude > -23.1 AND latitude < -22.7 AND longitude > -43.8 AND longitude < -43.1
""")

HEAT_GRID_SQL = with_inputs("""
SELECT CAST(floor(latitude / 0.01) AS BIGINT) AS cell_lat,
       CAST(floor(longitude / 0.01) AS BIGINT) AS cell_lon, count(*) AS n_points
FROM clean
WHERE latitude BETWEEN -23.2 AND -22.6 AND longitude BETWEEN -43.9 AND -43.0
GROUP BY 1, 2
""")

DISTRICT_CHOROPLETH_SQL = with_inputs("""
, n AS (SELECT d.district_id, d.district_name, d.geometry_wkt,
               (SELECT count(*) FROM clean c WHERE c.district_id = d.district_id) AS n_tickets
        FROM districts d),
r AS (SELECT min(n_tickets) AS lo, max(n_tickets) AS hi FROM n)
SELECT district_id, district_name, n_tickets,
       CAST(CASE WHEN hi = lo THEN 1
                 ELSE least(6, floor((n_tickets - lo) / ((hi - lo) / 6.0)) + 1) END AS INTEGER)
         AS class,
       geometry_wkt
FROM n, r
""")

TICKET_QUALITY_FLAGS_SQL = with_inputs("""
, per AS (SELECT ticket_id, count(*) AS n_rows, count(DISTINCT updated_at) AS n_versions
          FROM tickets GROUP BY ticket_id),
f AS (
  SELECT c.ticket_id, p.n_rows, p.n_versions,
    coalesce(c.closed_at < c.opened_at, false) AS negative_duration,
    c.closed_at IS NULL AS still_open,
    (c.latitude IS NULL OR c.longitude IS NULL OR isnan(c.latitude) OR isnan(c.longitude))
      AS coords_missing,
    NOT (c.latitude IS NULL OR c.longitude IS NULL OR isnan(c.latitude) OR isnan(c.longitude))
      AND NOT (c.latitude BETWEEN -23.2 AND -22.6 AND c.longitude BETWEEN -43.9 AND -43.0)
      AS coords_outside,
    NULLIF(trim(c.district_id), '') IS NULL
      OR NULLIF(trim(c.district_id), '') NOT IN (SELECT district_id FROM districts)
      AS district_unknown,
    coalesce(c.partition_date <> CAST(c.opened_at AS DATE), true) AS partition_mismatch,
    coalesce(trim(nfc_normalize(c.type)) <> c.type, false)
      OR coalesce(trim(nfc_normalize(c.subtype)) <> c.subtype, false)
      OR coalesce(trim(nfc_normalize(c.agency)) <> c.agency, false)
      OR coalesce(trim(nfc_normalize(c.category)) <> c.category, false) AS text_unclean
  FROM current_tickets c JOIN per p USING (ticket_id))
SELECT *, negative_duration OR coords_missing OR coords_outside OR district_unknown
          OR partition_mismatch OR text_unclean AS any_issue
FROM f
""")

AREA_TYPE_MIX_SQL = with_inputs("""
, top AS (SELECT type FROM clean WHERE type IS NOT NULL GROUP BY type
          ORDER BY count(*) DESC, type LIMIT 5),
t AS (SELECT d.planning_area, c.type FROM clean c JOIN districts d USING (district_id)
      WHERE d.planning_area IS NOT NULL),
areas AS (SELECT DISTINCT planning_area FROM t WHERE type IN (SELECT type FROM top))
SELECT a.planning_area, top.type,
       (SELECT count(*) FROM t WHERE t.planning_area = a.planning_area AND t.type = top.type)
         AS n_tickets
FROM areas a, top
""")

CONCENTRATION_RATIO_SQL = with_inputs("""
, v AS (SELECT d.district_name, count(*) AS n FROM clean c JOIN districts d USING (district_id)
        WHERE d.district_name IS NOT NULL GROUP BY 1 ORDER BY n DESC, district_name LIMIT 20)
SELECT count(*) AS n_districts, coalesce(max(n), 0) AS max_tickets,
       coalesce(min(n), 0) AS min_tickets, coalesce(max(n) / min(n), 0.0) AS ratio
FROM v
""")
