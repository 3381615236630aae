"""Demand forecasts per district: known counts by hand, no look ahead, better than weekday means."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketlens.operators import district_demand as dd
from ticketlens.plans import forecast
from ticketlens.plans.inputs import TicketData


def test_grid_holds_every_day_of_known_districts(spark):
    day = dt.date(2024, 2, 28)
    tickets = spark.createDataFrame([("1", day), ("1", day), ("9", day), (None, day)], "district_id string, partition_date date")
    districts = spark.createDataFrame([("1",), ("2",), (None,)], "district_id string")
    got = dd.district_days(tickets, districts, "2024-02-28", "2024-03-01").orderBy("district_id", "date").collect()
    assert [(r["district_id"], r["date"].day, r["actual"]) for r in got] == [
        ("1", 28, 2), ("1", 29, 0), ("1", 1, 0), ("2", 28, 0), ("2", 29, 0), ("2", 1, 0)]


def test_features_end_three_days_before(spark):
    start = dt.date(2024, 1, 1)
    grid = spark.createDataFrame([("1", start + dt.timedelta(i), i * i) for i in range(20)], "district_id string, date date, actual long")
    weather = spark.createDataFrame([(start, 30.0, 0.0)], "date date, temp_max double, precipitation_sum double")
    holidays = spark.createDataFrame([(start + dt.timedelta(15),)], "date date")
    rows = {(r["date"] - start).days: r for r in dd.forecast_features(grid, weather, holidays, weather).collect()}
    assert rows[2]["history"] == 0 and rows[2]["usual"] == 0
    r = rows[15]
    assert r["history"] == 13 and r["usual"] == pytest.approx(sum(i * i for i in range(13)) / 13)
    assert r["last_7"] == pytest.approx(sum(i * i for i in range(6, 13)) / 7)
    assert r["usual_weekday"] == pytest.approx((1 + 64) / 2)  # days 1 and 8
    assert r["usual_x_is_holiday"] == r["usual"] and r["usual_x_heat"] == 0


def test_forecast_beats_weekday_means_and_never_looks_ahead(spark, sf001):
    data = TicketData.of(spark, sf001)
    grid = data.keep(dd.district_days(data.clean, data.districts, "2023-01-01", "2024-12-31"))
    got, _ = forecast.district_forecasts(grid, data.weather, data.holiday_dates)
    usual = grid.where(F.year("date") == 2023).groupBy("district_id", F.weekday("date").alias("w")).agg(F.avg("actual").alias("mean"))
    both = got.withColumn("w", F.weekday("date")).join(usual, ["district_id", "w"])
    ours, theirs, n = both.agg(*[F.avg((F.col("actual") - F.col(c)) ** 2) for c in ("predicted", "mean")], F.count("*")).first()
    assert n == grid.where(F.year("date") == 2024).count() and ours <= theirs

    day = dt.date(2024, 6, 10)
    late = F.col("date") >= F.lit(day - dt.timedelta(2))
    other = grid.withColumn("actual", F.when(late, F.col("actual") * 3 + 5).otherwise(F.col("actual")))
    again, _ = forecast.district_forecasts(other, data.weather, data.holiday_dates)
    a, b = ({r["district_id"]: r["predicted"] for r in x.where(F.col("date") == day).collect()} for x in (got, again))
    assert a == pytest.approx(b, abs=1e-9)
