"""Operational views of the ticket flow: backlog, agency resolution times, feature catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.time import seconds_between
from ticketlens.operators.demand import describe_columns
from ticketlens.operators.ranking import exact_percentiles
from ticketlens.plans.inputs import TicketData, with_inputs


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets still open at the end of each day of the span.

    Each ticket adds +1 on its opening day and -1 on its closing day; the
    backlog is the running sum of the daily net change.  Only the day-level
    table (bounded by the calendar) is ordered, never the tickets.
    """
    clean = TicketData.of(spark, data_dir).clean
    opened = clean.select(F.to_date("opened_at").alias("date"), F.lit(1).alias("d"))
    closed = clean.where(F.col("closed_at").isNotNull()).select(
        F.to_date("closed_at").alias("date"), F.lit(-1).alias("d"))
    net = opened.unionByName(closed).groupBy("date").agg(
        F.count_if(F.col("d") == 1).alias("opened"), F.count_if(F.col("d") == -1).alias("closed"),
        F.sum("d").alias("net"))
    span = net.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    full = days.join(net, "date", "left").na.fill(0, ["opened", "closed", "net"])
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.select("date", F.col("opened").cast("long"), F.col("closed").cast("long"),
                       F.sum("net").over(w).cast("long").alias("backlog"))


def agency_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency and opening month: closed tickets, exact median and p90 hours to close."""
    clean = TicketData.of(spark, data_dir).clean.where(F.col("closed_at").isNotNull())
    t = clean.select(
        F.coalesce("agency", F.lit("unknown")).alias("agency"),
        F.trunc("open_date", "month").alias("month"),
        (seconds_between("opened_at", "closed_at") / 3600.0).alias("hours"),
    )
    keys = ["agency", "month"]
    counts = t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_closed"),
        F.avg((F.col("hours") <= 7 * 24).cast("int")).alias("resolved_rate"))
    q = exact_percentiles(t, "hours", [0.5, 0.9], keys).groupBy(*keys).agg(
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median_hours"),
        F.max(F.when(F.col("p") == 0.9, F.col("value"))).alias("p90_hours"))
    return counts.join(q, keys).select(*keys, "n_closed", "median_hours", "p90_hours",
                                       "resolved_rate")


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every column of the training feature matrix before scaling."""
    from ticketlens.plans.resolution import feature_set

    fs = feature_set(spark, data_dir)
    return describe_columns(fs.unscaled.where(F.col("split") == "train"), fs.feature_columns,
                            name="feature")


# Reference SQL (DuckDB) stating what the queries above return.
OPEN_BACKLOG_DAILY_SQL = with_inputs("""
, ev AS (SELECT CAST(opened_at AS DATE) AS date, 1 AS d FROM clean
         UNION ALL SELECT CAST(closed_at AS DATE), -1 FROM clean WHERE closed_at IS NOT NULL),
net AS (SELECT date, count_if(d = 1) AS opened, count_if(d = -1) AS closed, sum(d) AS net
        FROM ev GROUP BY date),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE)
                AS date FROM net)
SELECT days.date, coalesce(opened, 0) AS opened, coalesce(closed, 0) AS closed,
       CAST(sum(coalesce(net, 0)) OVER (ORDER BY days.date) AS BIGINT) AS backlog
FROM days LEFT JOIN net USING (date)
""")

AGENCY_RESOLUTION_TIMES_SQL = with_inputs("""
SELECT coalesce(agency, 'unknown') AS agency, date_trunc('month', open_date) AS month,
       count(*) AS n_closed,
       quantile_cont(epoch_us(closed_at - opened_at) / 3.6e9, 0.5) AS median_hours,
       quantile_cont(epoch_us(closed_at - opened_at) / 3.6e9, 0.9) AS p90_hours,
       avg(CAST(epoch_us(closed_at - opened_at) / 3.6e9 <= 168 AS INTEGER)) AS resolved_rate
FROM clean WHERE closed_at IS NOT NULL GROUP BY 1, 2
""")
