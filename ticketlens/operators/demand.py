"""Daily demand: counts per day, weather join, top types and day classes.

Ticket-level work here is a single aggregation to the day (or day x type)
grain with map-side partial aggregation; everything after that runs on
day-level tables, whose size is bounded by the calendar span, not by the
ticket volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.ranking import exact_percentiles
from ticketlens.schema import WEATHER_VARIABLES

def daily_counts(clean: DataFrame, date_col: str = "partition_date") -> DataFrame:
    """Tickets per day (each clean ticket once)."""
    return clean.groupBy(F.col(date_col).alias("date")).agg(F.count(F.lit(1)).alias("total_tickets"))


def daily_demand_weather(clean: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Days that have tickets and weather, with the day's seven weather columns.

    The weather side has one row per calendar day, so it is broadcast.
    """
    w = weather_days.select("date", *WEATHER_VARIABLES, "weather_code")
    return daily_counts(clean).join(F.broadcast(w), "date", "inner")


def top_types(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent folded types: rank, type, n_tickets, share of all tickets."""
    counts = clean.groupBy("type").agg(F.count(F.lit(1)).alias("n_tickets"))
    total = counts.agg(F.sum("n_tickets").alias("_all"))
    top = (
        counts.where(F.col("type").isNotNull())
        .orderBy(F.col("n_tickets").desc(), F.col("type").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("n_tickets").desc(), F.col("type").asc())
    return top.crossJoin(total).select(
        F.row_number().over(w).cast("int").alias("rank"),
        "type",
        "n_tickets",
        (F.col("n_tickets") / F.col("_all")).alias("share"),
    )


def daily_top_type_counts(clean: DataFrame, k: int = 10) -> DataFrame:
    """(date, type, n_tickets) for every date with a top-type ticket x each top type."""
    top = F.broadcast(top_types(clean, k).select("type"))
    counts = (
        clean.join(top, "type", "left_semi")
        .groupBy(F.col("partition_date").alias("date"), "type")
        .agg(F.count(F.lit(1)).alias("n_tickets"))
    )
    dates = counts.select("date").distinct()
    grid = dates.crossJoin(top)
    return (
        grid.join(counts, ["date", "type"], "left")
        .select("date", "type", F.coalesce("n_tickets", F.lit(0)).cast("long").alias("n_tickets"))
    )


def describe_columns(df: DataFrame, cols: list[str], name: str = "variable") -> DataFrame:
    """Per column: mean, exact median, sample std, min, max and missing share.

    One unpivot and one aggregate, so all columns are described in one pass.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), name, "value")
    stats = long.groupBy(name).agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        (F.count_if(F.col("value").isNull()) / F.count(F.lit(1))).alias("missing_share"),
    )
    med = exact_percentiles(long, "value", [0.5], [name]).select(
        name, F.col("value").alias("median"))
    return stats.join(med, name, "left").select(name, "mean", "median", "std", "min", "max",
                                                "missing_share")


def weather_summary(weather_days: DataFrame) -> DataFrame:
    """Mean, exact median, sample std, range and missing share per weather variable."""
    return describe_columns(weather_days, WEATHER_VARIABLES)


def extreme_weather_days(weather_days: DataFrame, q: float = 0.95, heat: float = 35.0) -> DataFrame:
    """Days with precipitation above the exact p-q of all days or temp_max > heat."""
    p = weather_days.agg(F.percentile("precipitation_sum", q).alias("p95"))
    flagged = weather_days.crossJoin(p).select(
        "date",
        F.coalesce(F.col("precipitation_sum") > F.col("p95"), F.lit(False)).alias("is_extreme_rain"),
        F.coalesce(F.col("temp_max") > F.lit(heat), F.lit(False)).alias("is_extreme_heat"),
        "precipitation_sum",
        "temp_max",
        "p95",
    )
    return flagged.where(F.col("is_extreme_rain") | F.col("is_extreme_heat"))


def day_classes(daily: DataFrame, extreme_days: DataFrame, holiday_dates: DataFrame) -> DataFrame:
    """Each demand day as normal, extreme, holiday or extreme_holiday."""
    ext = extreme_days.select("date", F.lit(True).alias("_ext"))
    hol = holiday_dates.select("date").distinct().select("date", F.lit(True).alias("_hol"))
    d = daily.select("date", "total_tickets").join(ext, "date", "left").join(hol, "date", "left")
    is_ext = F.coalesce("_ext", F.lit(False))
    is_hol = F.coalesce("_hol", F.lit(False))
    return d.select(
        "date",
        "total_tickets",
        is_ext.alias("is_extreme"),
        is_hol.alias("is_holiday"),
        F.when(is_ext & is_hol, "extreme_holiday")
        .when(is_hol, "holiday")
        .when(is_ext, "extreme")
        .otherwise("normal")
        .alias("day_type"),
    )


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Per group: n, mean, exact quartiles, whiskers at 1.5 IQR, outlier count."""
    v = F.col(value)
    q = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(v).alias("mean"),
        F.percentile(v, 0.25).alias("q1"),
        F.median(v).alias("median"),
        F.percentile(v, 0.75).alias("q3"),
    )
    joined = df.join(q, by)
    lo_fence = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi_fence = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    whiskers = joined.groupBy(by).agg(
        F.min(F.when(v >= lo_fence, v)).cast("double").alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).cast("double").alias("upper_whisker"),
    )
    out = q.join(whiskers, by)
    joined2 = df.join(out.select(by, "lower_whisker", "upper_whisker"), by)
    outliers = joined2.groupBy(by).agg(
        F.count_if((v < F.col("lower_whisker")) | (v > F.col("upper_whisker"))).alias("n_outliers")
    )
    return out.join(outliers, by)


def day_class_summary(classes: DataFrame) -> DataFrame:
    s = box_stats(classes, "total_tickets", "day_type")
    return s.select(
        "day_type", "n_days", "mean", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        "n_outliers",
    )


def type_rate_by_day_class(clean: DataFrame, classes: DataFrame, k: int = 5) -> DataFrame:
    """Average daily tickets of each top-k type on each class of day."""
    top = F.broadcast(top_types(clean, k).select("type"))
    day_type = F.broadcast(classes.select("date", "day_type"))
    counts = (
        clean.join(top, "type", "left_semi")
        .groupBy(F.col("partition_date").alias("date"), "type")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(day_type, "date")
        .groupBy("type", "day_type")
        .agg(F.sum("n").alias("n_tickets"))
    )
    n_days = classes.groupBy("day_type").agg(F.count(F.lit(1)).alias("n_days"))
    grid = top.crossJoin(n_days)
    return grid.join(counts, ["type", "day_type"], "left").select(
        "type",
        "day_type",
        F.coalesce("n_tickets", F.lit(0)).cast("long").alias("n_tickets"),
        "n_days",
        (F.coalesce("n_tickets", F.lit(0)) / F.col("n_days")).alias("rate"),
    )


def histogram(df: DataFrame, value: str, bins: int, by: str | None = None) -> DataFrame:
    """Equal-width bins over each group's own [lo, hi]; the last bin is closed.

    Rows: (by, bin, bin_low, bin_high, n) for bin = 1..bins, zero-filled.
    When lo = hi every value is in bin 1.
    """
    keys = [by] if by else []
    v = F.col(value).cast("double")
    rng = df.where(v.isNotNull()).groupBy(*keys).agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((v - F.col("lo")) / width) + 1, F.lit(bins))
    )
    ranged = df.where(v.isNotNull())
    ranged = ranged.join(F.broadcast(rng), keys) if keys else ranged.crossJoin(F.broadcast(rng))
    counts = ranged.groupBy(*keys, b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def daily_count_histogram(classes: DataFrame, bins: int = 30) -> DataFrame:
    h = histogram(classes, "total_tickets", bins, by="day_type")
    return h.select("day_type", "bin", "bin_low", "bin_high", F.col("n").alias("n_days"))
