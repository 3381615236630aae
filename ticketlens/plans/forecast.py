"""Daily demand forecast: feature matrix, ridge and forest models, evaluation.

The daily matrix has one row per day (bounded by the calendar span), so its
lags and trailing means use windows ordered by date over the whole table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens import storage
from ticketlens.operators import correlation, demand, district_demand, metrics, models
from ticketlens.operators.windows import lag_columns, trailing_means
from ticketlens.plans.inputs import TicketData
from ticketlens.schema import WEATHER_VARIABLES

FORECAST_FEATURES = [
    "month", "day_of_week", "day_of_month", "week_of_year", "is_weekend", "is_holiday",
    "is_extreme", *WEATHER_VARIABLES, "lag1", "lag2", "lag3", "lag7", "roll7", "roll14", "roll30",
]


def demand_feature_table(data: TicketData, include_current: bool = False) -> DataFrame:
    daily = demand.daily_demand_weather(data.clean, data.weather)
    classes = demand.day_classes(daily, demand.extreme_weather_days(data.weather),
                                 data.holiday_dates)
    d = classes.select("date", "is_holiday", "is_extreme").join(daily, "date")
    d = d.select(
        "date",
        F.year("date").alias("year"), F.month("date").alias("month"),
        F.weekday("date").alias("day_of_week"), F.dayofmonth("date").alias("day_of_month"),
        F.weekofyear("date").alias("week_of_year"),
        (F.weekday("date") >= 5).cast("int").alias("is_weekend"),
        F.col("is_holiday").cast("int").alias("is_holiday"),
        F.col("is_extreme").cast("int").alias("is_extreme"),
        *WEATHER_VARIABLES, "total_tickets",
    )
    d = lag_columns(d, "date", "total_tickets", (1, 2, 3, 7))
    d = trailing_means(d, "date", "total_tickets", (7, 14, 30), include_current=include_current)
    cols = ["date", "year", *FORECAST_FEATURES, "total_tickets"]
    return d.select(*cols).dropna()


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TicketData.of(spark, data_dir)
    if "demand_features" not in data.derived:
        data.derived["demand_features"] = data.keep(demand_feature_table(data))
    return data.derived["demand_features"]


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir)


def forecast_ridge(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    train = _features(spark, data_dir).where(F.col("year") == 2023)
    m = models.ridge_fit(train, FORECAST_FEATURES, "total_tickets", alpha)
    rows = [(f, float(b)) for f, b in zip(m["features"], m["coefficients"])]
    rows.append(("intercept", m["intercept"]))
    return spark.createDataFrame(rows, "term string, coefficient double")


def _forest_predictions(feats: DataFrame):
    train = feats.where(F.col("year") == 2023)
    test = feats.where(F.col("year") == 2024)
    model = models.forest_regressor(train, FORECAST_FEATURES, "total_tickets")
    pred = model.transform(models.assemble(test, FORECAST_FEATURES))
    return model, pred.select("date", F.col("total_tickets").alias("actual"),
                              F.col("prediction").alias("predicted"))


def forecast_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pred = _forest_predictions(_features(spark, data_dir))
    return pred


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge and forest forecasts of 2024 from 2023; metrics and models are saved."""
    feats = _features(spark, data_dir)
    train = feats.where(F.col("year") == 2023)
    test = feats.where(F.col("year") == 2024)
    ridge = models.ridge_fit(train, FORECAST_FEATURES, "total_tickets", 1.0)
    ridge_pred = models.ridge_predict(test, ridge).select(
        F.lit("ridge").alias("model"), "date", F.col("total_tickets").alias("actual"),
        "predicted")
    forest, forest_pred = _forest_predictions(feats)
    out = ridge_pred.unionByName(forest_pred.select(F.lit("forest").alias("model"), "*"))
    root = storage.fresh_path(spark, "demand_forecast")
    out = TicketData.of(spark, data_dir).keep(out)
    metrics.regression_metrics(out).write.mode("overwrite").parquet(f"{root}/metrics")
    forest.write().overwrite().save(f"{root}/models/forest")
    spark.createDataFrame([(json.dumps(ridge),)], "model string").coalesce(1).write.mode(
        "overwrite").json(f"{root}/models/ridge")
    return out


def district_forecasts(grid: DataFrame, weather: DataFrame, holidays: DataFrame) -> tuple[DataFrame, dict]:
    """Forecast every district's days of 2024 with one ridge model of all districts.

    The model learns from the days of 2023 that have four weeks of counts
    behind them.  Returns (district_id, date, actual, predicted) and the model.
    """
    normal = weather.where(F.year("date") == 2023).agg(*[F.avg(c).alias(c) for c in district_demand.WEATHER])
    rows = storage.cut_lineage(district_demand.forecast_features(grid, weather, holidays, normal))
    train = rows.where((F.year("date") == 2023) & (F.col("history") >= 28))
    model = models.ridge_fit(train, district_demand.FEATURES, "actual", 1.0)
    predicted = models.ridge_predict(rows.where(F.year("date") == 2024), model)
    return predicted.select("district_id", "date", "actual", F.greatest("predicted", F.lit(0.0)).alias("predicted")), model


def district_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets of each district and day of 2024, forecast three days ahead, so
    that crews can be placed before demand peaks.  The forecast table and the
    model are saved."""
    data = TicketData.of(spark, data_dir)
    grid = data.keep(district_demand.district_days(data.clean, data.districts, "2023-01-01", "2024-12-31"))
    out, model = district_forecasts(grid, data.weather, data.holiday_dates)
    root = storage.fresh_path(spark, "district_demand_forecast")
    spark.createDataFrame([(json.dumps(model),)], "model string").coalesce(1).write.json(f"{root}/model")
    out.write.parquet(f"{root}/forecast")
    return spark.read.schema(out.schema).parquet(f"{root}/forecast")


def _roll7_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    test = _features(spark, data_dir).where(F.col("year") == 2024)
    return test.select(F.lit("roll7").alias("model"), "date",
                       F.col("total_tickets").alias("actual"), F.col("roll7").alias("predicted"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.regression_metrics(_roll7_predictions(spark, data_dir))


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = _roll7_predictions(spark, data_dir).where(
        F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    res = pred.select((F.col("actual") - F.col("predicted")).alias("residual"))
    return correlation.qq_points(res)


def demand_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole demand analysis; writes every report and returns the daily table.

    Reports: weather correlations, per-type correlations, territory volumes
    and density, day classes with their tests, and the 2024 forecasts.
    """
    from ticketlens.plans import demand_queries as dq
    from ticketlens.plans import ticket_queries as tq

    root = storage.fresh_path(spark, "demand_study")
    reports = {
        "weather_demand_correlations": dq.weather_demand_correlations,
        "type_weather_correlations": dq.type_weather_correlations,
        "rain_accumulation_scan": dq.rain_accumulation_scan,
        "territory_volume": tq.territory_volume,
        "territory_density": tq.territory_density,
        "area_type_mix": tq.area_type_mix,
        "day_class_summary": dq.day_class_summary,
        "day_class_mann_whitney": dq.day_class_mann_whitney,
        "type_rate_by_day_class": dq.type_rate_by_day_class,
        "demand_forecast": demand_forecast,
    }
    for name, fn in reports.items():
        fn(spark, data_dir).write.mode("overwrite").parquet(f"{root}/{name}")
    return dq.daily_demand_weather(spark, data_dir)
