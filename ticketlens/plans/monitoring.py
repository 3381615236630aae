"""Watching the queue and the model over time: drift of inputs, recall and regional shares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.text import or_unknown
from ticketlens.operators import priority
from ticketlens.operators.features import ENCODED, TERRITORIAL, TEST_PERIOD, TRAIN_PERIOD
from ticketlens.operators.ranking import ordered_scan
from ticketlens.operators.windows import lookback_counts
from ticketlens.plans.inputs import TicketData
from ticketlens.plans.prioritization import scored_tickets, shared_components

#: Least share of a bin, so that one that is empty in a period stays finite.
LEAST_SHARE = 0.0001


def queue_by_period(spark: SparkSession, data_dir: str, period: Column, budget: float = 0.20) -> DataFrame:
    """Scored tickets with their period and region, and whether they are in the
    queue when the budget holds in each period."""
    data = TicketData.of(spark, data_dir)
    places = data.clean.select("ticket_id", "district_id", period.alias("period")).join(
        F.broadcast(data.districts.select("district_id", "admin_region")), "district_id", "left")
    rows = (priority.priority_score(shared_components(spark, data_dir)).select("ticket_id", "priority_score")
            .join(scored_tickets(spark, data_dir).select("ticket_id", "y_true"), "ticket_id").join(places, "ticket_id"))
    ranked = priority.rank_by_score(rows, group=["period"])
    sizes = ranked.groupBy("period").agg(F.floor(F.count("*") * budget + 1e-9).alias("k"))
    return ranked.join(F.broadcast(sizes), "period").withColumn("selected", F.col("rank") <= F.col("k"))


def queue_drift(spark: SparkSession, data_dir: str, budget: float = 0.20) -> DataFrame:
    """Per week of the scored tickets: share of the delayed ones that the week's queue holds."""
    delayed = F.col("y_true") == 0
    week = F.date_trunc("week", F.col("open_date")).cast("date")
    weekly = queue_by_period(spark, data_dir, week, budget).groupBy(F.col("period").alias("week_start")).agg(
        F.count("*").alias("n"), F.first("k").alias("k"), F.count_if(delayed).alias("n_delayed"),
        F.count_if(delayed & F.col("selected")).alias("delayed_selected"))
    return weekly.withColumn("recall", F.try_divide(F.col("delayed_selected").cast("double"), F.col("n_delayed")))


def with_months_left_out(monthly: DataFrame) -> DataFrame:
    """Length of each region's unbroken run of months without a selected ticket.
    Months without a row neither count nor break a run."""
    by_month = Window.partitionBy("admin_region").orderBy("month")
    runs = monthly.withColumn("run", F.count_if(F.col("n_selected") > 0).over(by_month))
    in_run = Window.partitionBy("admin_region", "run").orderBy("month")
    return runs.withColumn("months_left_out", F.count_if(F.col("n_selected") == 0).over(in_run).cast("int")).drop("run")


def regional_queue_monitor(spark: SparkSession, data_dir: str, budget: float = 0.20) -> DataFrame:
    """Per month and administrative region: share of tickets that reach the month's queue."""
    month = F.trunc("open_date", "month")
    monthly = (queue_by_period(spark, data_dir, month, budget).where("admin_region IS NOT NULL")
               .groupBy(F.col("period").alias("month"), "admin_region")
               .agg(F.count("*").alias("n_tickets"), F.count_if("selected").alias("n_selected"))
               .withColumn("selection_rate", F.col("n_selected") / F.col("n_tickets")))
    return with_months_left_out(monthly)


def decile_bins(values: DataFrame, fitted_on: Column) -> DataFrame:
    """Replace `value` of (feature, value, ...) by `bin`: how many of the nine
    decile cuts of the rows `fitted_on` lie below it.

    Cut i is the smallest value that i tenths of the non-NULL values do not
    exceed.  Rows are counted per distinct value first and the counts added up
    by range, so no feature is sorted in one task.
    """
    counts = values.where(fitted_on & F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count("*").alias("n"))
    upto = ordered_scan(counts, ["value"], group=["feature"], sums={"upto": "n"})
    total = counts.groupBy("feature").agg(F.sum("n").alias("total"))
    reached = [F.min(F.when(F.col("upto") * 10 >= F.col("total") * i, F.col("value"))) for i in range(1, 10)]
    cuts = upto.join(F.broadcast(total), "feature").groupBy("feature").agg(F.array(*reached).alias("cuts"))
    below = F.size(F.filter("cuts", lambda c: c < F.col("value")))
    return (values.join(F.broadcast(cuts), "feature", "left")
            .withColumn("bin", F.when(F.col("value").isNotNull(), F.coalesce(below, F.lit(0)).cast("string"))).drop("value", "cuts"))


def stability_index(counts: DataFrame) -> DataFrame:
    """Population stability index of each feature and month against the base period.

    Takes (feature, month, bin, n), month NULL for the base period: the sum
    over bins of (q - p) * ln(q / p), p and q being the base's and the month's
    shares of a bin that either has.
    """
    base = counts.where("month IS NULL").select("feature", "bin", F.col("n").alias("p"), F.lit(0).cast("long").alias("q"))
    now = counts.where("month IS NOT NULL").select("feature", "month", "bin", F.lit(0).cast("long").alias("p"), F.col("n").alias("q"))
    months = now.select("feature", "month").distinct()
    bins = (now.unionByName(base.join(months, "feature")).groupBy("feature", "month", "bin")
            .agg(F.sum("p").alias("p"), F.sum("q").alias("q")))
    whole = Window.partitionBy("feature", "month")
    shares = bins.select("feature", "month", F.sum("q").over(whole).alias("n"), *[
        F.greatest(F.coalesce(F.try_divide(F.col(c).cast("double"), F.sum(c).over(whole)), F.lit(0.0)), F.lit(LEAST_SHARE)).alias(c)
        for c in ("p", "q")])
    return shares.groupBy("feature", "month").agg(
        F.first("n").alias("n"), F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the model's ticket-level inputs have moved, per month of the test year."""
    data = TicketData.of(spark, data_dir)
    load = lookback_counts(data.clean, {"district_count_7d": "district_id", "type_count_7d": "type"})
    start, end = (F.lit(dt.date.fromisoformat(d)) for d in (TRAIN_PERIOD[0], TEST_PERIOD[1]))
    month = F.when(F.col("open_date") > F.lit(dt.date.fromisoformat(TRAIN_PERIOD[1])), F.trunc("open_date", "month"))
    levels = {c: or_unknown(c) for c in ENCODED}
    levels |= {"is_complaint": F.coalesce(F.col("category").contains("reclam"), F.lit(False)).cast("int").cast("string"),
               "hour": F.hour("opened_at").cast("string"), "weekday": F.weekday("opened_at").cast("string")}
    numbers = ["latitude", "longitude", *load.columns[1:]]
    rows = data.keep(
        data.clean.where(F.col("open_date").between(start, end)).join(load, "ticket_id", "left")
        .join(F.broadcast(data.districts.select("district_id", *TERRITORIAL)), "district_id", "left")
        .select(month.alias("month"), *[c.alias(name) for name, c in levels.items()], *[F.col(c).cast("double") for c in numbers]))
    named = rows.unpivot(["month"], list(levels), "feature", "bin")
    cut = decile_bins(rows.unpivot(["month"], numbers, "feature", "value"), F.col("month").isNull())
    counts = named.unionByName(cut).groupBy("feature", "month", "bin").agg(F.count("*").alias("n"))
    return stability_index(data.keep(counts))
