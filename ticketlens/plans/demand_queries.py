"""Demand analysis queries: each takes (spark, data_dir) and returns a DataFrame.

Days are partition days; ticket types are folded; weather comes from the
newest usable payload per day; holidays are the distinct holiday dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.operators import calendar, correlation, demand
from ticketlens.operators.windows import trailing_sums
from ticketlens.plans.inputs import TicketData, with_inputs
from ticketlens.schema import WEATHER_VARIABLES

DEMAND_VARIABLES = ["total_tickets", *WEATHER_VARIABLES]


def _daily(data: TicketData) -> DataFrame:
    """Daily demand with weather, materialized once per session and folder."""
    if "daily" not in data.derived:
        data.derived["daily"] = data.keep(demand.daily_demand_weather(data.clean, data.weather))
    return data.derived["daily"]


def _classes(data: TicketData) -> DataFrame:
    if "day_classes" not in data.derived:
        data.derived["day_classes"] = data.keep(demand.day_classes(
            _daily(data), demand.extreme_weather_days(data.weather), data.holiday_dates))
    return data.derived["day_classes"]


def daily_demand_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per partition day joined to that day's weather."""
    return _daily(TicketData.of(spark, data_dir))


def weather_demand_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman matrix of daily volume and six weather variables."""
    return correlation.correlation_matrix(_daily(TicketData.of(spark, data_dir)), DEMAND_VARIABLES)


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weather_summary(TicketData.of(spark, data_dir).weather)


def extreme_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.extreme_weather_days(TicketData.of(spark, data_dir).weather)


def day_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classes(TicketData.of(spark, data_dir))


def day_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.day_class_summary(_classes(TicketData.of(spark, data_dir)))


def type_rate_by_day_class(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TicketData.of(spark, data_dir)
    return demand.type_rate_by_day_class(data.clean, _classes(data), k=5)


def day_class_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.mann_whitney(_classes(TicketData.of(spark, data_dir)), "day_type",
                                    "total_tickets", "normal", ["holiday", "extreme"])


def daily_count_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return demand.daily_count_histogram(_classes(TicketData.of(spark, data_dir)), bins)


def holiday_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TicketData.of(spark, data_dir)
    return calendar.holiday_distance(data.clean, data.holiday_dates)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.calendar_features(TicketData.of(spark, data_dir).clean)


def top_types(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return demand.top_types(TicketData.of(spark, data_dir).clean, k)


def daily_top_type_counts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return demand.daily_top_type_counts(TicketData.of(spark, data_dir).clean, k)


def type_weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-10 type and weather variable: Pearson and Spearman r with p-values."""
    data = TicketData.of(spark, data_dir)
    series = demand.daily_top_type_counts(data.clean, 10)
    out = correlation.series_weather_correlations(series, data.weather, WEATHER_VARIABLES,
                                                  "type", "n_tickets")
    return out.select("type", "variable", "n", "pearson_r", "pearson_p", "spearman_r",
                      "spearman_p")


def rain_sensitive_types(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Top types ranked by |Spearman r| with daily precipitation."""
    corr = type_weather_correlations(spark, data_dir).where(
        F.col("variable") == "precipitation_sum"
    )
    ranked = corr.orderBy(F.abs("spearman_r").desc_nulls_last(), F.col("type").asc()).limit(k)
    w = F.row_number().over(
        Window.orderBy(F.abs("spearman_r").desc_nulls_last(), F.col("type").asc())
    )
    return ranked.select(w.cast("int").alias("rank"), "type", "spearman_r", "spearman_p")


def type_rain_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of each top type's daily count on precipitation."""
    data = TicketData.of(spark, data_dir)
    series = demand.daily_top_type_counts(data.clean, 10)
    pairs = series.join(F.broadcast(data.weather.select("date", "precipitation_sum")), "date",
                        "left")
    pairs = pairs.withColumn("y", F.col("n_tickets").cast("double"))
    return correlation.trend_lines(pairs, "type", "precipitation_sum", "y")


def rain_accumulation_scan(spark: SparkSession, data_dir: str, windows=(1, 2, 3, 4, 5)) -> DataFrame:
    """Spearman rho of demand against rain summed over 1..5 days, best window flagged."""
    data = TicketData.of(spark, data_dir)
    rain = trailing_sums(data.weather, "date", "precipitation_sum", windows, prefix="rain_")
    rain_long = rain.select(
        "date",
        F.explode(F.array(*[F.struct(F.lit(w).alias("w"), F.col(f"rain_{w}").alias("rain"))
                            for w in windows])).alias("s"),
    ).select("date", "s.w", F.round("s.rain", 9).alias("rain"))
    total = _daily(data).select("date", F.lit("total").alias("series"),
                                F.col("total_tickets").cast("double").alias("x"))
    types = demand.daily_top_type_counts(data.clean, 10).select(
        "date", F.col("type").alias("series"), F.col("n_tickets").cast("double").alias("x")
    )
    series = total.unionByName(types)
    series = series.withColumn("w", F.explode(F.array(*[F.lit(w) for w in windows])))
    pairs = series.join(F.broadcast(rain_long), ["date", "w"], "left").withColumnRenamed("rain", "y")
    corr = correlation.grouped_correlations(pairs, ["series", "w"], min_n=3)
    corr = corr.select("series", F.col("w").cast("int").alias("w"), "n",
                       F.col("spearman").alias("rho"))
    corr = correlation.with_t_p_values(corr, "rho", "p")
    best_w = Window.partitionBy("series").orderBy(F.abs("rho").desc_nulls_last(), F.col("w"))
    return corr.withColumn(
        "best", (F.row_number().over(best_w) == 1) & F.col("rho").isNotNull()
    ).select("series", "w", "n", "rho", "p", "best")


def district_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: Spearman correlation of its daily tickets with the day's rain."""
    data = TicketData.of(spark, data_dir)
    days = data.keep(_daily(data).where("precipitation_sum IS NOT NULL").select("date", F.col("precipitation_sum").alias("y")))
    counts = data.clean.groupBy("district_id", F.col("partition_date").alias("date")).agg(F.count("*").alias("n"))
    # Every district on every day: bounded by the dimension and the calendar.
    names = data.districts.select("district_id", "district_name")
    series = (names.select("district_id").crossJoin(F.broadcast(days)).join(counts, ["district_id", "date"], "left")
              .withColumn("x", F.coalesce("n", F.lit(0)).cast("double")))
    found = correlation.grouped_correlations(series, ["district_id"], min_n=3).select(
        "district_id", F.col("n").alias("n_days"), F.col("spearman").alias("spearman_r"))
    total = series.groupBy("district_id").agg(F.sum("x").cast("long").alias("n_tickets"))
    out = names.join(total, "district_id", "left").join(found, "district_id", "left").fillna(0, ["n_tickets", "n_days"])
    return correlation.with_t_p_values(out, "spearman_r", "spearman_p", "n_days").select(
        "district_id", "district_name", "n_tickets", "n_days", "spearman_r", "spearman_p")


# Reference SQL (DuckDB) stating what the queries above return.
DAILY_DEMAND_WEATHER_SQL = with_inputs("""
SELECT d.date, d.total_tickets, w.temp_max, w.temp_min, w.temp_mean, w.precipitation_sum,
       w.rain_sum, w.windspeed_max, w.weather_code
FROM (SELECT partition_date AS date, count(*) AS total_tickets FROM clean GROUP BY 1) d
JOIN weather w USING (date)
""")

TOP_TYPES_SQL = with_inputs("""
SELECT CAST(row_number() OVER (ORDER BY n DESC, type) AS INTEGER) AS rank, type,
       n AS n_tickets, n / (SELECT count(*) FROM clean) AS share
FROM (SELECT type, count(*) AS n FROM clean WHERE type IS NOT NULL GROUP BY type)
ORDER BY n DESC, type LIMIT 10
""")

WEATHER_SUMMARY_SQL = with_inputs("""
SELECT variable, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
       count_if(value IS NULL) / count(*) AS missing_share
FROM (SELECT date, temp_max, temp_min, temp_mean, precipitation_sum, rain_sum, windspeed_max
      FROM weather)
UNPIVOT INCLUDE NULLS (value FOR variable IN (temp_max, temp_min, temp_mean, precipitation_sum,
                                              rain_sum, windspeed_max))
GROUP BY variable
""")

EXTREME_WEATHER_DAYS_SQL = with_inputs("""
SELECT date,
       coalesce(precipitation_sum > p95, false) AS is_extreme_rain,
       coalesce(temp_max > 35, false) AS is_extreme_heat,
       precipitation_sum, temp_max, p95
FROM weather, (SELECT quantile_cont(precipitation_sum, 0.95) AS p95 FROM weather)
WHERE precipitation_sum > p95 OR temp_max > 35
""")

_DAY_CLASS_CTES = """
, daily AS (SELECT partition_date AS date, count(*) AS total_tickets FROM clean GROUP BY 1),
p AS (SELECT quantile_cont(precipitation_sum, 0.95) AS p95 FROM weather),
ext AS (SELECT date FROM weather, p WHERE precipitation_sum > p95 OR temp_max > 35),
d AS (SELECT daily.date, total_tickets,
             daily.date IN (SELECT date FROM ext) AS is_extreme,
             daily.date IN (SELECT date FROM holiday_dates) AS is_holiday
      FROM daily JOIN weather USING (date)),
classes AS (
  SELECT date, total_tickets, is_extreme, is_holiday,
         CASE WHEN is_extreme AND is_holiday THEN 'extreme_holiday' WHEN is_holiday THEN 'holiday'
              WHEN is_extreme THEN 'extreme' ELSE 'normal' END AS day_type
  FROM d)
"""

DAY_CLASSES_SQL = with_inputs(_DAY_CLASS_CTES + "SELECT * FROM classes")

CALENDAR_FEATURES_SQL = with_inputs("""
SELECT ticket_id, CAST(hour(opened_at) AS INTEGER) AS hour,
       CAST(isodow(opened_at) - 1 AS INTEGER) AS weekday,
       CAST(day(opened_at) AS INTEGER) AS day_of_month, CAST(month(opened_at) AS INTEGER) AS month,
       CAST(quarter(opened_at) AS INTEGER) AS quarter, CAST(year(opened_at) AS INTEGER) AS year,
       CAST(weekofyear(opened_at) AS INTEGER) AS iso_week,
       CAST(isodow(opened_at) >= 6 AS INTEGER) AS is_weekend,
       CAST(isodow(opened_at) <= 5 AND hour(opened_at) >= 8 AND hour(opened_at) < 18 AS INTEGER)
         AS is_business_hours
FROM clean
""")

HOLIDAY_DISTANCE_SQL = with_inputs("""
SELECT d.open_date,
       d.open_date IN (SELECT date FROM holiday_dates) AS is_holiday,
       CAST(coalesce((SELECT min(d.open_date - h.date) FROM holiday_dates h
                      WHERE h.date <= d.open_date), 365) AS INTEGER) AS days_since_last_holiday,
       CAST(coalesce((SELECT min(h.date - d.open_date) FROM holiday_dates h
                      WHERE h.date >= d.open_date), 365) AS INTEGER) AS days_until_next_holiday
FROM (SELECT DISTINCT open_date FROM clean) d
""")

WEATHER_DEMAND_PEARSON_SQL = with_inputs("""
, daily AS (SELECT d.date, CAST(d.n AS DOUBLE) AS total_tickets, w.* EXCLUDE (date)
            FROM (SELECT partition_date AS date, count(*) AS n FROM clean GROUP BY 1) d
            JOIN weather w USING (date)),
long AS (SELECT * FROM (SELECT date, total_tickets, temp_max, temp_min, temp_mean,
                                 precipitation_sum, rain_sum, windspeed_max FROM daily)
         UNPIVOT INCLUDE NULLS (value FOR var IN (total_tickets, temp_max, temp_min, temp_mean,
                                                  precipitation_sum, rain_sum, windspeed_max)))
SELECT a.var AS var_x, b.var AS var_y,
       count(*) FILTER (WHERE a.value IS NOT NULL AND b.value IS NOT NULL) AS n,
       CASE WHEN stddev_pop(a.value) FILTER (WHERE b.value IS NOT NULL) > 0
             AND stddev_pop(b.value) FILTER (WHERE a.value IS NOT NULL) > 0
            THEN corr(a.value, b.value) END AS pearson
FROM long a JOIN long b USING (date)
GROUP BY 1, 2
""")

DAILY_TOP_TYPE_COUNTS_SQL = with_inputs("""
, top AS (SELECT type FROM clean WHERE type IS NOT NULL GROUP BY type
          ORDER BY count(*) DESC, type LIMIT 10),
c AS (SELECT partition_date AS date, type, count(*) AS n FROM clean
      WHERE type IN (SELECT type FROM top) GROUP BY 1, 2)
SELECT d.date, top.type, coalesce(c.n, 0) AS n_tickets
FROM (SELECT DISTINCT date FROM c) d CROSS JOIN top
LEFT JOIN c ON c.date = d.date AND c.type = top.type
""")

DAY_CLASS_SUMMARY_SQL = with_inputs(_DAY_CLASS_CTES + """
, q AS (SELECT day_type, count(*) AS n_days, avg(total_tickets) AS mean,
               quantile_cont(total_tickets, 0.25) AS q1, quantile_cont(total_tickets, 0.5) AS median,
               quantile_cont(total_tickets, 0.75) AS q3
        FROM classes GROUP BY day_type),
w AS (SELECT q.*,
             (SELECT min(total_tickets) FROM classes c WHERE c.day_type = q.day_type
                AND total_tickets >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             (SELECT max(total_tickets) FROM classes c WHERE c.day_type = q.day_type
                AND total_tickets <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q)
SELECT day_type, n_days, mean, q1, median, q3, CAST(lower_whisker AS DOUBLE) AS lower_whisker,
       CAST(upper_whisker AS DOUBLE) AS upper_whisker,
       (SELECT count(*) FROM classes c WHERE c.day_type = w.day_type
          AND (total_tickets < lower_whisker OR total_tickets > upper_whisker)) AS n_outliers
FROM w
""")

TYPE_RATE_BY_DAY_CLASS_SQL = with_inputs(_DAY_CLASS_CTES + """
, top AS (SELECT type FROM clean WHERE type IS NOT NULL GROUP BY type
          ORDER BY count(*) DESC, type LIMIT 5),
nd AS (SELECT day_type, count(*) AS n_days FROM classes GROUP BY 1),
cnt AS (SELECT c.type, k.day_type, count(*) AS n FROM clean c
        JOIN classes k ON k.date = c.partition_date
        WHERE c.type IN (SELECT type FROM top) GROUP BY 1, 2)
SELECT top.type, nd.day_type, coalesce(cnt.n, 0) AS n_tickets, nd.n_days,
       coalesce(cnt.n, 0) / nd.n_days AS rate
FROM top CROSS JOIN nd LEFT JOIN cnt ON cnt.type = top.type AND cnt.day_type = nd.day_type
""")

DAILY_COUNT_HISTOGRAM_SQL = with_inputs(_DAY_CLASS_CTES + """
, r AS (SELECT day_type, CAST(min(total_tickets) AS DOUBLE) AS lo,
               CAST(max(total_tickets) AS DOUBLE) AS hi FROM classes GROUP BY 1),
b AS (SELECT c.day_type,
             CASE WHEN r.hi = r.lo THEN 1
                  ELSE least(CAST(floor((c.total_tickets - r.lo) / ((r.hi - r.lo) / 30.0)) AS INTEGER)
                             + 1, 30) END AS bin
      FROM classes c JOIN r USING (day_type)),
grid AS (SELECT r.day_type, r.lo, r.hi, CAST(g.bin AS INTEGER) AS bin
         FROM r, range(1, 31) g(bin))
SELECT grid.day_type, grid.bin,
       grid.lo + (grid.bin - 1) * ((grid.hi - grid.lo) / 30.0) AS bin_low,
       grid.lo + grid.bin * ((grid.hi - grid.lo) / 30.0) AS bin_high,
       (SELECT count(*) FROM b WHERE b.day_type = grid.day_type AND b.bin = grid.bin) AS n_days
FROM grid
""")
