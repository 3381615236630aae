"""Daily demand of many districts at once: a full grid of days and what was known about each.

Tickets are counted once per district and day; everything after that works on
the grid, whose size is districts x days however many tickets there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days between the last count that a forecast may use and the day it is for.
HORIZON = 3
#: Columns of the weather table that a forecast uses.
WEATHER = ["temp_max", "precipitation_sum"]
#: What a district's usual demand is multiplied with, one learned factor each.
CONDITIONS = ["monday", "friday", "saturday", "sunday", "is_holiday", "heat", "rain", "rain_day", "city_trend"]
LEVELS = ["usual", "usual_weekday", "last_28", "last_7"]
FEATURES = [*LEVELS, *[f"usual_x_{c}" for c in CONDITIONS]]


def district_days(clean: DataFrame, districts: DataFrame, start: str, end: str) -> DataFrame:
    """district_id, date and `actual`, its tickets: each known district on every day from `start` to `end`.

    Tickets without a district, or of one that is not in `districts`, are left out.
    """
    days = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
    grid = districts.select("district_id").where("district_id IS NOT NULL").distinct().select("district_id", days.alias("date"))
    counts = clean.groupBy("district_id", F.col("partition_date").alias("date")).agg(F.count("*").alias("n"))
    return grid.join(counts, ["district_id", "date"], "left").select("district_id", "date", F.coalesce("n", F.lit(0)).alias("actual"))


def forecast_features(grid: DataFrame, weather: DataFrame, holidays: DataFrame, normal: DataFrame) -> DataFrame:
    """Add FEATURES and `history`, the days of counts behind them.

    Counts reach up to HORIZON days before the date, a weekday's up to a week
    before it.  `usual` is the district's mean so far, `city_trend` how far the
    last four weeks of the whole city lay above or below its own mean.  Days
    without weather get that of `normal`, a row of WEATHER.
    """
    def before(frame: int | None = None, keys: tuple[str, ...] = ("district_id",)):
        first = Window.unboundedPreceding if frame is None else -(HORIZON + frame - 1)
        return Window.partitionBy(*keys).orderBy("date").rowsBetween(first, -HORIZON)

    def mean(value: str, window) -> Column:
        return F.coalesce(F.avg(value).over(window), F.lit(0.0))

    city = grid.groupBy("date").agg(F.sum("actual").alias("all"))
    trend = F.coalesce(F.try_divide(F.avg("all").over(before(28, ())), F.avg("all").over(before(None, ()))) - 1, F.lit(0.0))
    weekday = F.weekday("date")
    known = normal.select(*[F.coalesce(c, F.lit(0.0)).alias(f"normal_{c}") for c in WEATHER])
    days = (city.select("date", trend.alias("city_trend"))
            .join(F.broadcast(weather.select("date", *WEATHER)), "date", "left")
            .join(F.broadcast(holidays.select("date", F.lit(1).alias("is_holiday"))), "date", "left")
            .crossJoin(F.broadcast(known))
            .withColumns({c: F.coalesce(c, f"normal_{c}") for c in WEATHER})
            .select("date", "city_trend", F.coalesce("is_holiday", F.lit(0)).alias("is_holiday"),
                    *[(weekday == i).cast("int").alias(name) for i, name in ((0, "monday"), (4, "friday"), (5, "saturday"), (6, "sunday"))],
                    ((F.col("temp_max") - F.col("normal_temp_max")) / 10).alias("heat"),
                    (F.col("precipitation_sum") / 10).alias("rain"), (F.col("precipitation_sum") > 1).cast("int").alias("rain_day")))
    same_weekday = Window.partitionBy("district_id", F.weekday("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    known_days = grid.select(
        "district_id", "date", "actual", F.count("*").over(before()).alias("history"),
        mean("actual", before()).alias("usual"), mean("actual", same_weekday).alias("usual_weekday"),
        mean("actual", before(28)).alias("last_28"), mean("actual", before(7)).alias("last_7"))
    return known_days.join(F.broadcast(days), "date").select(
        "district_id", "date", "actual", "history", *LEVELS,
        *[(F.col("usual") * F.col(c)).alias(f"usual_x_{c}") for c in CONDITIONS])
