"""Resolution feature job and its component queries.

The feature job turns clean tickets, weather, holidays and districts into a
labeled training matrix (closed tickets opened in the training year) and a
test matrix (the test year), with every fitted statistic taken from training
rows only.  Counts of recent load are taken over all tickets, before any
split, so they describe what an agent would have seen.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens import storage
from ticketlens.operators import calendar, features as fx
from ticketlens.operators.joins import sized_lookup
from ticketlens.operators.sampling import assign_folds as _assign_folds
from ticketlens.operators.sampling import stratified_sample as _stratified_sample
from ticketlens.operators.windows import lookback_counts as _lookback_counts
from ticketlens.plans.inputs import TicketData, with_inputs

TEMPORAL = [
    "hour_of_day", "day_of_week", "day_of_month", "month", "quarter", "is_weekend", "is_holiday",
    "is_business_hours", "days_since_last_holiday", "days_until_next_holiday",
]
WEATHER = [*fx.NUMERIC[2:], "is_extreme_rain", "is_extreme_heat"]
TERRITORY = [
    "latitude", "longitude", "coords_missing", "district_id_encoded", "admin_region_id_encoded",
    "planning_area_encoded", "subprefecture_encoded", "district_resolution_rate",
]
OTHER = ["type_encoded", "subtype_encoded", "agency_encoded", "is_complaint",
         "district_count_7d", "type_count_7d"]
BASE_FEATURES = TEMPORAL + WEATHER + TERRITORY + OTHER

# Raw context kept beside the features for error analysis and coverage.
CONTEXT = ["hour", "district_id", "type", "planning_area"]


class ResolutionInputs:
    """Component tables of the feature job for one data folder."""

    def __init__(self, data: TicketData):
        self.data = data

    @classmethod
    def of(cls, data: TicketData) -> "ResolutionInputs":
        """The shared instance for these inputs."""
        if "resolution" not in data.derived:
            data.derived["resolution"] = cls(data)
        return data.derived["resolution"]

    @cached_property
    def labels(self) -> DataFrame:
        """Closed tickets with split, duration, resolved, delayed and open_date."""
        return self.data.keep(fx.resolution_labels(self.data.clean, keep_open_date=True))

    @cached_property
    def scored(self) -> DataFrame:
        """Stand-in scored test tickets (see `standin_scored`)."""
        return self.data.keep(standin_scored(self.of_split("test"), standin_state(self)))

    @cached_property
    def labeled(self) -> DataFrame:
        return self.labels.where(F.col("split").isNotNull())

    @cached_property
    def weather(self) -> DataFrame:
        return fx.tickets_with_weather(self.data.clean, self.labels, self.data.weather)

    @cached_property
    def rows(self) -> DataFrame:
        """Labeled tickets with every feature that needs no fitting."""
        return self.data.keep(feature_rows(self.data))

    def of_split(self, split: str) -> DataFrame:
        return self.rows.where(F.col("split") == split)

    @cached_property
    def numeric(self) -> DataFrame:
        """Labeled tickets with the eight numeric columns (before completion)."""
        return self.rows.select("ticket_id", "split", *fx.NUMERIC)

    @cached_property
    def encoder(self):
        return fx.target_encode_fit(self.of_split("train"))

    @cached_property
    def folds(self) -> DataFrame:
        train = self.of_split("train").select("ticket_id", "resolved", *fx.ENCODED)
        return _assign_folds(train, k=5, seed=42, stratify="resolved")

    @cached_property
    def district_rates(self):
        return fx.district_rate_fit(self.of_split("train"))


def _inputs(spark: SparkSession, data_dir: str) -> ResolutionInputs:
    return ResolutionInputs.of(TicketData.of(spark, data_dir))


def resolution_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed tickets labeled resolved within 7 days (elapsed) or delayed."""
    return _inputs(spark, data_dir).labels.drop("open_date")


def ticket_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.ticket_attributes(TicketData.of(spark, data_dir).clean)


def tickets_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).weather


def lookback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-day district and type load before each ticket opened, over all tickets."""
    return recent_load(TicketData.of(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = _inputs(spark, data_dir).labeled
    total = lab.agg(F.count(F.lit(1)).alias("_all"))
    per = lab.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("resolved").cast("long").alias("n_resolved"),
        F.sum("delayed").cast("long").alias("n_delayed"),
    )
    return per.crossJoin(total).select(
        "split", "n_rows", "n_resolved", "n_delayed",
        (F.col("n_resolved") / F.col("n_rows")).alias("resolved_rate"),
        (F.col("n_rows") / F.col("_all")).alias("share"),
    )


def stratified_sample(spark: SparkSession, data_dir: str, n: int = 50_000,
                      seed: int = 42) -> DataFrame:
    lab = _inputs(spark, data_dir).labels
    years = lab.select("ticket_id", F.year("open_date").cast("int").alias("year"), "resolved")
    return _stratified_sample(years, n=n, seed=seed, strata=("year", "resolved"))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).folds.select("ticket_id", "resolved", "fold")


def target_encode_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.target_encode_oof(_inputs(spark, data_dir).folds)


def _stored(spark: SparkSession, data_dir: str, name: str, fitted: DataFrame) -> DataFrame:
    """Write a fitted table where later jobs find it, and read it from there."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    path = storage.work_path(spark, "fitted", tag, name)
    fitted.write.mode("overwrite").parquet(path)
    return spark.read.schema(fitted.schema).parquet(path)


def target_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodings of test tickets; the fitted levels and prior are stored."""
    ri = _inputs(spark, data_dir)
    mapping, prior = ri.encoder
    return fx.target_encode_apply(ri.of_split("test"), _stored(spark, data_dir, "encoding", mapping),
                                  _stored(spark, data_dir, "encoding_prior", prior))


def district_resolution_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticket's district rate; the fitted rates are stored."""
    ri = _inputs(spark, data_dir)
    rates, prior = ri.district_rates
    lab = ri.rows.select("ticket_id", "split", "district_id")
    return fx.district_rate_apply(lab, _stored(spark, data_dir, "district_rates", rates),
                                  _stored(spark, data_dir, "district_prior", prior)).select(
        "ticket_id", "split", "district_id", "rate")


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.missing_flags_fit(_inputs(spark, data_dir).numeric)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns with gaps filled; the fitted medians are stored."""
    num = _inputs(spark, data_dir).numeric
    medians = _stored(spark, data_dir, "medians", fx.median_fit(num))
    return fx.median_apply(num, medians).select("ticket_id", "split", *fx.NUMERIC)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns on the training scale; the fitted scaler is stored."""
    num = _inputs(spark, data_dir).numeric
    filled = fx.median_apply(num, fx.median_fit(num))
    scaler = _stored(spark, data_dir, "scaler", fx.scaler_fit(filled, fx.NUMERIC))
    return fx.scaler_apply(filled, scaler, fx.NUMERIC).select("ticket_id", "split", *fx.NUMERIC)


def check_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap report of the eight numeric columns before imputation (does not raise)."""
    return fx.check_complete(_inputs(spark, data_dir).numeric, fx.NUMERIC)


@dataclass
class FeatureSet:
    """The feature matrix and the fitted state needed to rebuild it for scoring."""

    matrix: DataFrame
    feature_columns: list[str]
    unscaled: DataFrame
    fitted: dict[str, DataFrame] = field(default_factory=dict)


def open_tickets(data: TicketData) -> DataFrame:
    """Tickets that are still open: split 'open' and no label."""
    return data.clean.where(F.col("closed_at").isNull()).withColumns(
        {"split": F.lit("open"), "resolved": F.lit(None).cast("int")})


def feature_rows(data: TicketData, tickets: DataFrame | None = None,
                 rain_p95: DataFrame | None = None) -> DataFrame:
    """Tickets (default: the labeled ones) with every feature that needs no fitting.

    `rain_p95` is the extreme-rain threshold, by default that of the training days.

    One pass over the clean tickets with broadcast lookups of the day-level
    tables (weather, holiday distance) and the district dimension, so no
    ticket-level shuffle happens here.
    """
    ri = ResolutionInputs.of(data)
    w = F.broadcast(data.weather.select(F.col("date").alias("open_date"), *fx.NUMERIC[2:]))
    hol = F.broadcast(calendar.holiday_distance(data.clean, data.holiday_dates).select(
        "open_date", F.col("is_holiday").cast("int").alias("is_holiday"),
        "days_since_last_holiday", "days_until_next_holiday"))
    dist = F.broadcast(data.districts.select("district_id", *fx.TERRITORIAL))
    if rain_p95 is None:
        rain_p95 = fx.training_rain_p95(ri.labels, data.weather)
    p95 = F.broadcast(rain_p95)
    cal = calendar.calendar_columns("opened_at")
    if tickets is None:
        tickets = fx.with_labels(data.clean).where(F.col("split").isNotNull())
    j = tickets.join(w, "open_date", "left").join(hol, "open_date", "left").join(
        dist, "district_id", "left").crossJoin(p95)
    unknown = F.lit("unknown")
    return j.select(
        "ticket_id", "split", "resolved",
        cal["hour"].alias("hour_of_day"), cal["weekday"].alias("day_of_week"),
        cal["day_of_month"].alias("day_of_month"), cal["month"].alias("month"),
        cal["quarter"].alias("quarter"), cal["is_weekend"].alias("is_weekend"), "is_holiday",
        cal["is_business_hours"].alias("is_business_hours"), "days_since_last_holiday",
        "days_until_next_holiday",
        *fx.NUMERIC[2:],
        F.coalesce(F.col("precipitation_sum") > F.col("p95"), F.lit(False)).cast("int").alias(
            "is_extreme_rain"),
        F.coalesce(F.col("temp_max") > F.lit(35.0), F.lit(False)).cast("int").alias(
            "is_extreme_heat"),
        "latitude", "longitude", F.col("latitude").isNull().cast("int").alias("coords_missing"),
        F.coalesce(F.col("category").contains("reclam"), F.lit(False)).cast("int").alias(
            "is_complaint"),
        *[F.coalesce(c, unknown).alias(c) for c in fx.ENCODED],
        F.hour("opened_at").alias("hour"), F.col("planning_area").alias("raw_planning_area"),
    )


def recent_load(data: TicketData) -> DataFrame:
    """The 7-day load of district and type before each ticket, over all tickets."""
    return _lookback_counts(data.clean, {"district_count_7d": "district_id", "type_count_7d": "type"})


def with_context(data: TicketData, encoded: DataFrame, rates: DataFrame,
                 prior: DataFrame, load: DataFrame | None = None) -> DataFrame:
    """Add the fitted district rate and the 7-day load (counted now unless given) to encoded rows."""
    lookup = sized_lookup(rates.select("district_id",
                                       F.col("rate").alias("district_resolution_rate")))
    m = encoded.join(lookup, "district_id", "left").crossJoin(F.broadcast(prior))
    m = m.withColumn("district_resolution_rate",
                     F.coalesce("district_resolution_rate", "g")).drop("g")
    load = recent_load(data) if load is None else load
    return m.join(load, "ticket_id").withColumn("planning_area", F.col("raw_planning_area"))


def with_gaps_flagged(m: DataFrame, flags: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the fitted missing flags; returns the rows and the feature columns."""
    flagged = [r["column"] for r in flags.where("flagged").orderBy("column").collect()]
    columns = BASE_FEATURES + [f"{c}_missing" for c in flagged]
    m = fx.add_missing_flags(m, flagged)
    return m.withColumns({c: F.col(c).cast("double") for c in columns}), columns


def scoring_features(data: TicketData, tickets: DataFrame | None,
                     fitted: dict[str, DataFrame]) -> tuple[DataFrame, list[str]]:
    """Feature rows of tickets that no statistic was fitted on, from stored state."""
    rows = feature_rows(data, tickets, fitted["rain_p95"])
    encoded = fx.encode_wide(rows, fitted["encoding"].select("column", "level", "value"),
                             prior=fitted["encoding_prior"])
    m = with_context(data, encoded, fitted["district_rates"], fitted["district_prior"])
    m, columns = with_gaps_flagged(m, fitted["missing_flags"])
    m = fx.median_apply(m, fitted["medians"])
    m = fx.scaler_apply(m, fitted["scaler"], fx.scaled_columns(columns))
    return m.select("ticket_id", "split", "resolved", *columns, *CONTEXT), columns


def build_feature_set(data: TicketData, checkpoint: bool = True, tickets: DataFrame | None = None,
                      load: DataFrame | None = None) -> FeatureSet:
    """Labeled, encoded, imputed and scaled matrices for both splits.

    `tickets` are clean tickets with `resolved` and a `split` of their own, by
    default all labeled ones split by year; `load` is their `recent_load`, for
    callers that keep it.

    Training rows get out-of-fold encodings; test rows get encodings fitted on
    all training rows.  Encoding and rate maps are lookup joins against small
    fitted tables; the only ticket-level shuffles are the fold ranking and the
    7-day load counts.  Reused intermediates and the result are checkpointed
    into the shared folder, so every fit starts from a short lineage;
    `checkpoint=False` keeps everything lazy and suits only tiny inputs (the
    unmaterialized plan grows with every reuse).
    """
    keep = storage.cut_lineage if checkpoint else (lambda df: df)
    # Both are read by several fits and lookups below: materialize them once.
    labels = ResolutionInputs.of(data).labels if tickets is None else tickets
    rain_p95 = keep(fx.training_rain_p95(labels, data.weather))
    rows = keep(feature_rows(data, tickets, rain_p95))
    train = keep(_assign_folds(rows.where(F.col("split") == "train"), k=5, seed=42,
                               stratify="resolved"))
    test = rows.where(F.col("split") == "test")
    mapping, prior = fx.target_encode_fit(train)
    oof = fx.target_encode_oof_map(train)
    train_enc = fx.encode_wide(train, oof, fold="fold").drop("fold")
    test_enc = fx.encode_wide(test, mapping.select("column", "level", "value"), prior=prior)
    m = train_enc.unionByName(test_enc)

    rates, rate_prior = fx.district_rate_fit(train)
    m = with_context(data, m, rates, rate_prior, load)

    # The joined matrix feeds four fits and the final projection: materialize it once.
    m = keep(m)
    flags = fx.missing_flags_fit(m)
    unscaled, feature_columns = with_gaps_flagged(m, flags)
    medians = fx.median_fit(m)
    m = fx.median_apply(unscaled, medians)
    to_scale = fx.scaled_columns(feature_columns)
    scaler = fx.scaler_fit(m, to_scale)
    m = fx.scaler_apply(m, scaler, to_scale)
    m = keep(m.select("ticket_id", "split", "resolved", *feature_columns, *CONTEXT))
    report = fx.check_complete(m, feature_columns)
    fx.assert_complete(report)
    return FeatureSet(
        matrix=m,
        feature_columns=feature_columns,
        unscaled=unscaled,
        fitted={
            "encoding": mapping, "encoding_prior": prior, "district_rates": rates,
            "district_prior": rate_prior, "missing_flags": flags, "medians": medians,
            "scaler": scaler, "rain_p95": rain_p95,
        },
    )


FITTED_TABLES = ["encoding", "encoding_prior", "district_rates", "district_prior",
                 "missing_flags", "medians", "scaler", "rain_p95"]


def store_fitted(fs: FeatureSet, root: str) -> None:
    """Write every fitted table, so that later sessions can score new tickets."""
    for name in FITTED_TABLES:
        fs.fitted[name].write.mode("overwrite").parquet(f"{root}/{name}")


def load_fitted(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{root}/{name}") for name in FITTED_TABLES}


def store_feature_set(fs: FeatureSet, root: str) -> None:
    """Write the matrix partitioned by split and every fitted table beside it."""
    fs.matrix.write.mode("overwrite").partitionBy("split").parquet(f"{root}/matrix")
    store_fitted(fs, f"{root}/fitted")


def feature_set(spark: SparkSession, data_dir: str) -> FeatureSet:
    """The feature set of a folder, built once per session."""
    data = TicketData.of(spark, data_dir)
    if "feature_set" not in data.derived:
        data.derived["feature_set"] = build_feature_set(data)
    return data.derived["feature_set"]


def build_ticket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole resolution feature job; returns both matrices in one table."""
    return feature_set(spark, data_dir).matrix


STANDIN_STATE = ["subtypes", "prior", "rates", "medians", "rain_p95"]


def standin_state(ri: ResolutionInputs) -> dict[str, DataFrame]:
    """What the stand-in formula takes from training tickets."""
    mapping, prior = ri.encoder
    return {"subtypes": mapping.where(F.col("column") == "subtype").select(
                F.col("level").alias("subtype"), F.col("value").alias("subtype_encoded")),
            "prior": prior,
            "rates": ri.district_rates[0].select("district_id", F.col("rate").alias("district_rate")),
            "medians": fx.median_fit(ri.rows, ["precipitation_sum"]),
            "rain_p95": fx.training_rain_p95(ri.labels, ri.data.weather)}


def standin_scored(rows: DataFrame, state: dict[str, DataFrame]) -> DataFrame:
    """Deterministic stand-in scores of feature rows (evaluation fixtures).

    y_proba = round(min(1, subtype encoding x district rate / g), 9).
    """
    subtypes, districts, prior = sized_lookup(state["subtypes"]), sized_lookup(state["rates"]), state["prior"]
    test = fx.median_apply(rows, state["medians"], ["precipitation_sum"])
    s = test.join(subtypes, "subtype", "left").join(districts, "district_id", "left").crossJoin(
        F.broadcast(prior))
    s = s.withColumns({c: F.coalesce(c, "g") for c in ("subtype_encoded", "district_rate")})
    s = s.withColumn("y_proba", F.round(F.least(
        F.lit(1.0), F.col("subtype_encoded") * F.col("district_rate") / F.col("g")), 9))
    return s.select(
        "ticket_id", F.col("resolved").cast("int").alias("y_true"), "y_proba",
        (F.col("y_proba") >= 0.5).cast("int").alias("y_pred"), "subtype_encoded", "district_rate",
        "precipitation_sum", "is_extreme_rain", "is_extreme_heat",
        F.col("raw_planning_area").alias("planning_area"), "district_id", "type",
        F.col("hour").cast("int").alias("hour"),
    )


def standin_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test tickets scored by a fixed formula standing in for a trained model."""
    return _inputs(spark, data_dir).scored


# Reference SQL (DuckDB) stating what the component queries above return.
RESOLUTION_LABELS_SQL = with_inputs("""
SELECT ticket_id,
       CASE WHEN year(open_date) = 2023 THEN 'train' WHEN year(open_date) = 2024 THEN 'test' END
         AS split,
       epoch_us(closed_at - opened_at) / 1e6 AS duration_s,
       CAST(epoch_us(closed_at - opened_at) <= CAST(604800000000 AS BIGINT) AS INTEGER) AS resolved,
       1 - CAST(epoch_us(closed_at - opened_at) <= CAST(604800000000 AS BIGINT) AS INTEGER) AS delayed
FROM clean WHERE closed_at IS NOT NULL
""")

TICKET_ATTRIBUTES_SQL = with_inputs("""
SELECT ticket_id, latitude, longitude, CAST(latitude IS NULL AS INTEGER) AS coords_missing,
       coalesce(type, 'unknown') AS type, coalesce(subtype, 'unknown') AS subtype,
       coalesce(agency, 'unknown') AS agency, coalesce(district_id, 'unknown') AS district_id,
       CAST(coalesce(contains(category, 'reclam'), false) AS INTEGER) AS is_complaint
FROM clean
""")

CLASS_BALANCE_SQL = with_inputs("""
, lab AS (SELECT CASE WHEN year(open_date) = 2023 THEN 'train'
                      WHEN year(open_date) = 2024 THEN 'test' END AS split,
                 CAST(epoch_us(closed_at - opened_at) <= CAST(604800000000 AS BIGINT) AS INTEGER) AS r
          FROM clean WHERE closed_at IS NOT NULL)
SELECT split, count(*) AS n_rows, sum(r) AS n_resolved, count(*) - sum(r) AS n_delayed,
       sum(r) / count(*) AS resolved_rate,
       count(*) / (SELECT count(*) FROM lab WHERE split IS NOT NULL) AS share
FROM lab WHERE split IS NOT NULL GROUP BY split
""")

LOOKBACK_COUNTS_SQL = with_inputs("""
, k AS (SELECT ticket_id, opened_at, coalesce(district_id, 'unknown') AS d,
               coalesce(type, 'unknown') AS t FROM clean)
SELECT a.ticket_id,
       (SELECT count(*) FROM k b WHERE b.d = a.d AND b.opened_at >= a.opened_at - INTERVAL 7 DAY
          AND b.opened_at < a.opened_at) AS district_count_7d,
       (SELECT count(*) FROM k b WHERE b.t = a.t AND b.opened_at >= a.opened_at - INTERVAL 7 DAY
          AND b.opened_at < a.opened_at) AS type_count_7d
FROM k a
""")

_LABELED_CTES = """
, lab AS (
  SELECT *, CASE WHEN year(open_date) = 2023 THEN 'train'
                 WHEN year(open_date) = 2024 THEN 'test' END AS split,
         CAST(epoch_us(closed_at - opened_at) <= CAST(604800000000 AS BIGINT) AS INTEGER)
           AS resolved
  FROM clean WHERE closed_at IS NOT NULL),
labeled AS (SELECT * FROM lab WHERE split IS NOT NULL),
train_p95 AS (
  SELECT quantile_cont(precipitation_sum, 0.95) AS p95 FROM weather
  WHERE date IN (SELECT open_date FROM lab WHERE split = 'train')),
tw AS (
  SELECT c.ticket_id, w.temp_max, w.temp_min, w.temp_mean, w.precipitation_sum, w.rain_sum,
         w.windspeed_max,
         CAST(coalesce(w.precipitation_sum > (SELECT p95 FROM train_p95), false) AS INTEGER)
           AS is_extreme_rain,
         CAST(coalesce(w.temp_max > 35, false) AS INTEGER) AS is_extreme_heat
  FROM clean c LEFT JOIN weather w ON w.date = c.open_date),
levels AS (
  SELECT c.ticket_id, coalesce(c.type, 'unknown') AS type,
         coalesce(c.subtype, 'unknown') AS subtype, coalesce(c.agency, 'unknown') AS agency,
         coalesce(c.district_id, 'unknown') AS district_id,
         coalesce(d.admin_region_id, 'unknown') AS admin_region_id,
         coalesce(d.planning_area, 'unknown') AS planning_area,
         coalesce(d.subprefecture, 'unknown') AS subprefecture
  FROM clean c LEFT JOIN districts d ON c.district_id = d.district_id),
nums AS (
  SELECT l.ticket_id, l.split, c.latitude, c.longitude, tw.temp_max, tw.temp_min, tw.temp_mean,
         tw.precipitation_sum, tw.rain_sum, tw.windspeed_max
  FROM labeled l JOIN clean c USING (ticket_id) JOIN tw USING (ticket_id))
"""

TICKETS_WITH_WEATHER_SQL = with_inputs(_LABELED_CTES + "SELECT * FROM tw")

DISTRICT_RESOLUTION_RATE_SQL = with_inputs(_LABELED_CTES + """
, rates AS (SELECT coalesce(district_id, 'unknown') AS district_id, avg(resolved) AS rate
            FROM labeled WHERE split = 'train' GROUP BY 1),
g AS (SELECT avg(resolved) AS g FROM labeled WHERE split = 'train')
SELECT l.ticket_id, l.split, coalesce(l.district_id, 'unknown') AS district_id,
       coalesce(r.rate, (SELECT g FROM g)) AS rate
FROM labeled l LEFT JOIN rates r ON r.district_id = coalesce(l.district_id, 'unknown')
""")

TARGET_ENCODE_APPLY_SQL = with_inputs(_LABELED_CTES + """
, long AS (
  SELECT ticket_id, split, resolved, colname, level
  FROM (SELECT l.ticket_id, l.split, l.resolved, v.* EXCLUDE (ticket_id)
        FROM labeled l JOIN levels v USING (ticket_id))
  UNPIVOT (level FOR colname IN (type, subtype, agency, district_id, admin_region_id,
                                 planning_area, subprefecture))),
g AS (SELECT avg(resolved) AS g FROM labeled WHERE split = 'train'),
fit AS (SELECT colname, level, sum(resolved) AS s, count(*) AS n FROM long
        WHERE split = 'train' GROUP BY 1, 2)
SELECT t.ticket_id, t.colname AS "column", t.level,
       coalesce((f.s + 10 * (SELECT g FROM g)) / (f.n + 10), (SELECT g FROM g)) AS value
FROM long t LEFT JOIN fit f USING (colname, level)
WHERE t.split = 'test'
""")

MISSING_FLAGS_SQL = with_inputs(_LABELED_CTES + """
, shares AS (
  SELECT * FROM (
    SELECT count_if(latitude IS NULL) / count(*) AS latitude,
           count_if(longitude IS NULL) / count(*) AS longitude,
           count_if(temp_max IS NULL) / count(*) AS temp_max,
           count_if(temp_min IS NULL) / count(*) AS temp_min,
           count_if(temp_mean IS NULL) / count(*) AS temp_mean,
           count_if(precipitation_sum IS NULL) / count(*) AS precipitation_sum,
           count_if(rain_sum IS NULL) / count(*) AS rain_sum,
           count_if(windspeed_max IS NULL) / count(*) AS windspeed_max
    FROM nums WHERE split = 'train')
  UNPIVOT (train_missing_share FOR colname IN (latitude, longitude, temp_max, temp_min,
                                               temp_mean, precipitation_sum, rain_sum,
                                               windspeed_max)))
SELECT colname AS "column", train_missing_share, train_missing_share > 0.05 AS flagged,
       CASE WHEN train_missing_share > 0.05 THEN colname || '_missing' END AS flag_column
FROM shares
""")

MEDIAN_IMPUTE_SQL = with_inputs(_LABELED_CTES + """
, med AS (
  SELECT median(latitude) AS latitude, median(longitude) AS longitude,
         median(temp_max) AS temp_max, median(temp_min) AS temp_min,
         median(temp_mean) AS temp_mean, median(precipitation_sum) AS precipitation_sum,
         median(rain_sum) AS rain_sum, median(windspeed_max) AS windspeed_max
  FROM nums WHERE split = 'train')
SELECT n.ticket_id, n.split,
       coalesce(n.latitude, m.latitude) AS latitude, coalesce(n.longitude, m.longitude) AS longitude,
       coalesce(n.temp_max, m.temp_max) AS temp_max, coalesce(n.temp_min, m.temp_min) AS temp_min,
       coalesce(n.temp_mean, m.temp_mean) AS temp_mean,
       coalesce(n.precipitation_sum, m.precipitation_sum) AS precipitation_sum,
       coalesce(n.rain_sum, m.rain_sum) AS rain_sum,
       coalesce(n.windspeed_max, m.windspeed_max) AS windspeed_max
FROM nums n, med m
""")

STANDIN_CTES_SQL = _LABELED_CTES + """
, g AS (SELECT avg(resolved) AS g FROM labeled WHERE split = 'train'),
sub_fit AS (SELECT v.subtype, sum(l.resolved) AS s, count(*) AS n
            FROM labeled l JOIN levels v USING (ticket_id) WHERE l.split = 'train' GROUP BY 1),
rates AS (SELECT coalesce(district_id, 'unknown') AS district_id, avg(resolved) AS rate
          FROM labeled WHERE split = 'train' GROUP BY 1),
med AS (SELECT median(precipitation_sum) AS p FROM nums WHERE split = 'train'),
scored AS (
  SELECT l.ticket_id, l.resolved AS y_true,
         coalesce((f.s + 10 * (SELECT g FROM g)) / (f.n + 10), (SELECT g FROM g))
           AS subtype_encoded,
         coalesce(r.rate, (SELECT g FROM g)) AS district_rate,
         coalesce(tw.precipitation_sum, (SELECT p FROM med)) AS precipitation_sum,
         tw.is_extreme_rain, tw.is_extreme_heat, d.planning_area,
         v.district_id, v.type, CAST(hour(l.opened_at) AS INTEGER) AS hour
  FROM labeled l JOIN levels v USING (ticket_id) JOIN tw USING (ticket_id)
  LEFT JOIN sub_fit f ON f.subtype = v.subtype
  LEFT JOIN rates r ON r.district_id = v.district_id
  LEFT JOIN districts d ON d.district_id = l.district_id
  WHERE l.split = 'test'),
standin AS (
  SELECT ticket_id, y_true,
         round(least(1.0, subtype_encoded * district_rate / (SELECT g FROM g)), 9) AS y_proba,
         subtype_encoded, district_rate, precipitation_sum, is_extreme_rain, is_extreme_heat,
         planning_area, district_id, type, hour
  FROM scored)
"""

STANDIN_SCORES_SQL = with_inputs(STANDIN_CTES_SQL + """
SELECT ticket_id, y_true, y_proba, CAST(y_proba >= 0.5 AS INTEGER) AS y_pred, subtype_encoded,
       district_rate, precipitation_sum, is_extreme_rain, is_extreme_heat, planning_area,
       district_id, type, hour
FROM standin
""")
