"""The shared inputs of every job, built lazily from one data folder.

`TicketData.of(spark, data_dir)` reads the four landed tables from
`<data_dir>/<name>.parquet` and exposes the cleaned forms later jobs start
from.  One instance is shared per session and folder, and the tables most
jobs start from (clean tickets, weather days) are written to the shared
checkpoint folder: later plans read only the columns they use, nothing is
pinned in executor memory, and a lost executor costs no recomputation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators.cleaning import normalize_tickets
from ticketlens.storage import cut_lineage, stamp
from ticketlens.sources import (
    holiday_set,
    load_districts,
    merge_ticket_versions,
    parse_holiday_payloads,
    parse_weather_payloads,
    read_holiday_raw,
    read_tickets,
    read_weather_raw,
)

DEFAULT_START = "2023-01-01"
DEFAULT_END = "2024-12-31"
DEFAULT_YEARS = (2023, 2024)


_SHARED: dict[tuple, "TicketData"] = {}


class TicketData:
    """Lazily built inputs for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                 end: str = DEFAULT_END, years=DEFAULT_YEARS):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.start, self.end, self.years = start, end, tuple(years)
        self.derived: dict = {}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
           end: str = DEFAULT_END, years=DEFAULT_YEARS) -> "TicketData":
        """The shared instance for this session, folder and analysis span, as
        long as the export's files stay the same."""
        folder = data_dir.rstrip("/")
        key = (spark.sparkContext.applicationId, id(spark), folder, str(start), str(end), tuple(years),
               stamp(spark, f"{folder}/tickets.parquet"))
        if key not in _SHARED:
            _SHARED[key] = cls(spark, data_dir, start, end, years)
        return _SHARED[key]

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a reused table; later plans start from it, not its lineage."""
        return cut_lineage(df)

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    @cached_property
    def versions(self) -> DataFrame:
        """Every stored ticket row, versions and repeats included."""
        return read_tickets(self.spark, self.path("tickets"))

    @cached_property
    def current(self) -> DataFrame:
        """One row per ticket: its newest version."""
        return merge_ticket_versions(self.versions)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean current tickets (folded keys, trimmed codes, NULL for NaN)."""
        return self.keep(normalize_tickets(self.current))

    @cached_property
    def districts(self) -> DataFrame:
        return load_districts(self.spark, self.path("districts"))

    @cached_property
    def districts_with_geometry(self) -> DataFrame:
        return load_districts(self.spark, self.path("districts"), geometry=True)

    @cached_property
    def weather_raw(self) -> DataFrame:
        return read_weather_raw(self.spark, self.path("weather_raw"))

    @cached_property
    def weather(self) -> DataFrame:
        """One validated weather row per day of the analysis span."""
        return self.keep(parse_weather_payloads(self.weather_raw, self.start, self.end))

    @cached_property
    def holidays(self) -> DataFrame:
        return parse_holiday_payloads(read_holiday_raw(self.spark, self.path("holiday_raw")),
                                      self.years)

    @cached_property
    def holiday_dates(self) -> DataFrame:
        return self.keep(holiday_set(self.holidays))


# Reference SQL (DuckDB dialect) for the shared inputs, used by tests to
# check the queries built on them.  Tables are views named tickets,
# districts, weather_raw and holiday_raw.
CLEAN_TICKETS_SQL = r"""
current_tickets AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) AS rn
    FROM tickets) WHERE rn = 1
),
clean AS (
  SELECT ticket_id, opened_at, closed_at, updated_at, partition_date,
    CAST(opened_at AS DATE) AS open_date,
    NULLIF(lower(trim(regexp_replace(nfc_normalize(type), '\s+', ' ', 'g'))), '') AS type,
    NULLIF(lower(trim(regexp_replace(nfc_normalize(subtype), '\s+', ' ', 'g'))), '') AS subtype,
    NULLIF(lower(trim(regexp_replace(nfc_normalize(category), '\s+', ' ', 'g'))), '') AS category,
    NULLIF(lower(trim(regexp_replace(nfc_normalize(agency), '\s+', ' ', 'g'))), '') AS agency,
    status,
    NULLIF(trim(district_id), '') AS district_id,
    CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
    address
  FROM current_tickets
)"""

WEATHER_DAYS_SQL = r"""
weather_valid AS (
  SELECT fetch_id, fetched_at,
    CASE WHEN json_valid(payload) THEN payload END AS p
  FROM weather_raw WHERE http_status = 200 AND payload IS NOT NULL
),
weather_arrays AS (
  SELECT fetch_id, fetched_at,
    json_extract(p, '$.daily.time') AS a_time,
    json_extract(p, '$.daily.temperature_2m_max') AS a_tmax,
    json_extract(p, '$.daily.temperature_2m_min') AS a_tmin,
    json_extract(p, '$.daily.temperature_2m_mean') AS a_tmean,
    json_extract(p, '$.daily.precipitation_sum') AS a_prec,
    json_extract(p, '$.daily.rain_sum') AS a_rain,
    json_extract(p, '$.daily.windspeed_10m_max') AS a_wind,
    json_extract(p, '$.daily.weathercode') AS a_code
  FROM weather_valid WHERE p IS NOT NULL
),
weather_usable AS (
  SELECT * FROM weather_arrays
  WHERE a_time IS NOT NULL AND a_tmax IS NOT NULL AND a_tmin IS NOT NULL
    AND a_tmean IS NOT NULL AND a_prec IS NOT NULL AND a_rain IS NOT NULL
    AND a_wind IS NOT NULL AND a_code IS NOT NULL
    AND json_array_length(a_tmax) = json_array_length(a_time)
    AND json_array_length(a_tmin) = json_array_length(a_time)
    AND json_array_length(a_tmean) = json_array_length(a_time)
    AND json_array_length(a_prec) = json_array_length(a_time)
    AND json_array_length(a_rain) = json_array_length(a_time)
    AND json_array_length(a_wind) = json_array_length(a_time)
    AND json_array_length(a_code) = json_array_length(a_time)
),
weather_entries AS (
  SELECT fetch_id, fetched_at,
    CAST(json_extract_string(a_time, '$[' || i || ']') AS DATE) AS date,
    TRY_CAST(json_extract_string(a_tmax, '$[' || i || ']') AS DOUBLE) AS temp_max,
    TRY_CAST(json_extract_string(a_tmin, '$[' || i || ']') AS DOUBLE) AS temp_min,
    TRY_CAST(json_extract_string(a_tmean, '$[' || i || ']') AS DOUBLE) AS temp_mean,
    TRY_CAST(json_extract_string(a_prec, '$[' || i || ']') AS DOUBLE) AS precipitation_sum,
    TRY_CAST(json_extract_string(a_rain, '$[' || i || ']') AS DOUBLE) AS rain_sum,
    TRY_CAST(json_extract_string(a_wind, '$[' || i || ']') AS DOUBLE) AS windspeed_max,
    CAST(TRY_CAST(json_extract_string(a_code, '$[' || i || ']') AS DOUBLE) AS INTEGER)
      AS weather_code
  FROM weather_usable, range(0, CAST(json_array_length(a_time) AS BIGINT)) r(i)
),
weather AS (
  SELECT date, temp_max, temp_min, temp_mean, precipitation_sum, rain_sum, windspeed_max,
    weather_code, fetch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, fetch_id DESC)
               AS rn
        FROM weather_entries WHERE date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31')
  WHERE rn = 1
)"""

HOLIDAY_DATES_SQL = r"""
holiday_dates AS (
  SELECT DISTINCT CAST(json_extract_string(h, '$.date') AS DATE) AS date
  FROM (SELECT unnest(json_extract(CASE WHEN json_valid(payload) THEN payload END, '$[*]')) AS h
        FROM holiday_raw WHERE year IN (2023, 2024))
)"""


def with_inputs(body: str) -> str:
    """Prefix a query with the clean-ticket, weather and holiday CTEs."""
    return "WITH " + ",".join([CLEAN_TICKETS_SQL, WEATHER_DAYS_SQL, HOLIDAY_DATES_SQL]) + "\n" + body
