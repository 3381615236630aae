"""Calendar parts of opening times and distance to holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NO_HOLIDAY_DAYS = 365


def calendar_columns(ts: str) -> dict[str, F.Column]:
    """Calendar parts of a wall-clock timestamp (no zone conversion)."""
    t = F.col(ts)
    wd = F.weekday(t)
    hr = F.hour(t)
    return {
        "hour": hr,
        "weekday": wd,
        "day_of_month": F.dayofmonth(t),
        "month": F.month(t),
        "quarter": F.quarter(t),
        "year": F.year(t),
        "iso_week": F.weekofyear(t),
        "is_weekend": (wd >= 5).cast("int"),
        "is_business_hours": ((wd < 5) & (hr >= 8) & (hr < 18)).cast("int"),
    }


def calendar_features(clean: DataFrame, ts: str = "opened_at") -> DataFrame:
    cols = calendar_columns(ts)
    return clean.select("ticket_id", *[c.cast("int").alias(k) for k, c in cols.items()])


def holiday_distance(dates: DataFrame, holiday_dates: DataFrame, date_col: str = "open_date",
                     default: int = NO_HOLIDAY_DAYS) -> DataFrame:
    """As-of join of each date to the previous and next holiday.

    Resolved on the distinct-date table (bounded by the calendar span, not by
    ticket volume): dates and holidays are merged in date order, and the last
    holiday at or before / first holiday at or after each date are read with
    ignore-nulls window functions.  Callers join the result back on the date.
    """
    d = dates.select(F.col(date_col).alias("d")).where(F.col("d").isNotNull()).distinct()
    h = holiday_dates.select(F.col("date").alias("d")).distinct().withColumn("h", F.col("d"))
    merged = d.join(h, "d", "full")
    before = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.orderBy("d").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    prev_h = F.last("h", ignorenulls=True).over(before)
    next_h = F.first("h", ignorenulls=True).over(after)
    out = merged.select(
        "d",
        F.col("h").isNotNull().alias("is_holiday"),
        F.coalesce(F.datediff("d", prev_h), F.lit(default)).cast("int").alias(
            "days_since_last_holiday"
        ),
        F.coalesce(F.datediff(next_h, "d"), F.lit(default)).cast("int").alias(
            "days_until_next_holiday"
        ),
    )
    return out.join(d, "d", "left_semi").withColumnRenamed("d", date_col)
