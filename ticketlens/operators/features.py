"""Leakage-safe resolution features.

Everything that is fitted (encodings, district rates, p95 of rain, medians,
scaler) is fitted on training rows only and applied to both splits.  Fitted
state is a small DataFrame; applying it is a join (sized lookup) or a
one-row broadcast cross join, so ticket-level rows are never collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.text import or_unknown
from ticketlens.functions.time import seconds_between
from ticketlens.operators.joins import sized_lookup
from ticketlens.operators.ranking import exact_percentiles
from ticketlens.schema import WEATHER_VARIABLES

TRAIN_PERIOD = ("2023-01-01", "2023-12-31")
TEST_PERIOD = ("2024-01-01", "2024-12-31")

CATEGORICAL = ["type", "subtype", "agency", "district_id"]
TERRITORIAL = ["admin_region_id", "planning_area", "subprefecture"]
ENCODED = CATEGORICAL + TERRITORIAL
NUMERIC = ["latitude", "longitude", *WEATHER_VARIABLES]
SMOOTHING = 10.0


def _d(x) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x))


def split_column(date_col: str, train=TRAIN_PERIOD, test=TEST_PERIOD) -> F.Column:
    c = F.col(date_col)
    return (
        F.when(c.between(F.lit(_d(train[0])), F.lit(_d(train[1]))), F.lit("train"))
        .when(c.between(F.lit(_d(test[0])), F.lit(_d(test[1]))), F.lit("test"))
    )


def with_labels(clean: DataFrame, days: int = 7, open: str = "drop", train=TRAIN_PERIOD,
                test=TEST_PERIOD) -> DataFrame:
    """Clean tickets plus split, duration_s, resolved and delayed.

    resolved = 1 when closed within `days` x 86,400 s of elapsed time.
    open='drop' removes tickets with no closing time; open='late' keeps them
    as delayed with a NULL duration.
    """
    if open not in ("drop", "late"):
        raise ValueError("open must be 'drop' or 'late'")
    src = clean.where(F.col("closed_at").isNotNull()) if open == "drop" else clean
    dur = seconds_between("opened_at", "closed_at")
    resolved = F.coalesce((dur <= F.lit(days * 86400.0)).cast("int"), F.lit(0))
    return src.withColumns({
        "split": split_column("open_date", train, test),
        "duration_s": dur,
        "resolved": resolved,
        "delayed": 1 - resolved,
    })


def resolution_labels(clean: DataFrame, days: int = 7, open: str = "drop", train=TRAIN_PERIOD,
                      test=TEST_PERIOD, keep_open_date: bool = False) -> DataFrame:
    """One row per labeled ticket: split, duration_s, resolved, delayed."""
    cols = ["ticket_id", "split", "duration_s", "resolved", "delayed"]
    out = with_labels(clean, days, open, train, test)
    return out.select(*cols, "open_date") if keep_open_date else out.select(*cols)


def ticket_attributes(clean: DataFrame) -> DataFrame:
    """Location, missing flag, categorical levels ('unknown' for missing), complaint flag."""
    return clean.select(
        "ticket_id",
        "latitude",
        "longitude",
        F.col("latitude").isNull().cast("int").alias("coords_missing"),
        *[or_unknown(c).alias(c) for c in CATEGORICAL],
        F.coalesce(F.col("category").contains("reclam"), F.lit(False)).cast("int").alias(
            "is_complaint"
        ),
    )


def training_rain_p95(labels_with_date: DataFrame, weather: DataFrame, q: float = 0.95):
    """Exact p95 of precipitation over distinct weather days opened on by training tickets."""
    train_days = labels_with_date.where(F.col("split") == "train").select(
        F.col("open_date").alias("date")
    ).distinct()
    return weather.join(train_days, "date", "left_semi").agg(
        F.percentile("precipitation_sum", q).alias("p95")
    )


def tickets_with_weather(clean: DataFrame, labels_with_date: DataFrame, weather: DataFrame,
                         heat: float = 35.0) -> DataFrame:
    """Weather of each ticket's opening day with training-threshold extreme flags."""
    p95 = F.broadcast(training_rain_p95(labels_with_date, weather))
    w = F.broadcast(weather.select(F.col("date").alias("open_date"), *WEATHER_VARIABLES))
    t = clean.select("ticket_id", "open_date").join(w, "open_date", "left").crossJoin(p95)
    return t.select(
        "ticket_id",
        *WEATHER_VARIABLES,
        F.coalesce(F.col("precipitation_sum") > F.col("p95"), F.lit(False)).cast("int").alias(
            "is_extreme_rain"
        ),
        F.coalesce(F.col("temp_max") > F.lit(heat), F.lit(False)).cast("int").alias(
            "is_extreme_heat"
        ),
    )


# ---------------------------------------------------------------- encodings


def _long_levels(df: DataFrame, extra: list[str]) -> DataFrame:
    return df.select("ticket_id", *extra, *ENCODED).unpivot(
        ["ticket_id", *extra], ENCODED, "column", "level"
    )


def target_encode_fit(train: DataFrame, label: str = "resolved",
                      m: float = SMOOTHING) -> tuple[DataFrame, DataFrame]:
    """Fit smoothed encodings on training rows (ticket_id, label, levels).

    Returns (mapping: column, level, value, n, s), (prior: one row with g).
    """
    prior = train.agg(F.avg(label).alias("g"))
    long = _long_levels(train, [label])
    stats = long.groupBy("column", "level").agg(
        F.sum(label).cast("double").alias("s"), F.count(F.lit(1)).alias("n")
    )
    mapping = stats.crossJoin(F.broadcast(prior)).select(
        "column", "level", "n", "s",
        ((F.col("s") + m * F.col("g")) / (F.col("n") + m)).alias("value"),
    )
    return mapping, prior


def target_encode_apply(df: DataFrame, mapping: DataFrame, prior: DataFrame) -> DataFrame:
    """Long form (ticket_id, column, level, value); unseen levels get the prior g."""
    long = _long_levels(df, [])
    lookup = sized_lookup(mapping.select("column", "level", "value"))
    out = long.join(lookup, ["column", "level"], "left").crossJoin(F.broadcast(prior))
    return out.select("ticket_id", "column", "level",
                      F.coalesce("value", "g").alias("value"))


def target_encode_oof_map(train: DataFrame, label: str = "resolved", fold: str = "fold",
                          m: float = SMOOTHING) -> DataFrame:
    """(column, level, fold, value): the encoding a row of that fold receives.

    One aggregate by (column, level, fold) gives every fold's sums; totals
    minus the row's own fold give the out-of-fold statistics.
    """
    prior = train.agg(F.avg(label).alias("g"))
    long = _long_levels(train, [label, fold])
    per_fold = long.groupBy("column", "level", fold).agg(
        F.sum(label).cast("double").alias("sf"), F.count(F.lit(1)).alias("nf")
    )
    totals = per_fold.groupBy("column", "level").agg(F.sum("sf").alias("s"), F.sum("nf").alias("n"))
    return per_fold.join(totals, ["column", "level"]).crossJoin(F.broadcast(prior)).select(
        "column", "level", fold,
        ((F.col("s") - F.col("sf") + m * F.col("g")) / (F.col("n") - F.col("nf") + m)).alias(
            "value"
        ),
    )


def target_encode_oof(train: DataFrame, label: str = "resolved", fold: str = "fold",
                      m: float = SMOOTHING) -> DataFrame:
    """Out-of-fold encoding in long form: each row sees only the other folds' labels."""
    lookup = sized_lookup(target_encode_oof_map(train, label, fold, m))
    long = _long_levels(train, [label, fold])
    return long.join(lookup, ["column", "level", fold], "left").select(
        "ticket_id", "column", "level", "value"
    )


def encode_wide(rows: DataFrame, mapping: DataFrame, prior: DataFrame | None = None,
                fold: str | None = None, suffix: str = "_encoded") -> DataFrame:
    """Add `<column>_encoded` for each encoded level column by lookup joins.

    `mapping` is (column, level[, fold], value); it is measured once and
    broadcast when small, so the rows are never shuffled for the lookups.
    Levels missing from the mapping get the prior g when one is given.
    """
    lookup = sized_lookup(mapping)
    out = rows
    keys = [fold] if fold else []
    for c in ENCODED:
        part = lookup.where(F.col("column") == c).select(
            F.col("level").alias(c), *keys, F.col("value").alias(c + suffix))
        out = out.join(part, [c, *keys], "left")
    if prior is not None:
        out = out.crossJoin(F.broadcast(prior)).withColumns(
            {c + suffix: F.coalesce(F.col(c + suffix), F.col("g")) for c in ENCODED}).drop("g")
    return out


def district_rate_fit(train: DataFrame, label: str = "resolved") -> tuple[DataFrame, DataFrame]:
    """Unsmoothed training rate per district id, and the training prior g."""
    rates = train.groupBy("district_id").agg(F.avg(label).alias("rate"))
    return rates, train.agg(F.avg(label).alias("g"))


def district_rate_apply(df: DataFrame, rates: DataFrame, prior: DataFrame) -> DataFrame:
    """Rate of each row's district; the prior g when the district has no training row."""
    lookup = sized_lookup(rates)
    return df.join(lookup, "district_id", "left").crossJoin(F.broadcast(prior)).withColumn(
        "rate", F.coalesce("rate", "g")
    ).drop("g")


# ------------------------------------------------------- numeric completion


def missing_flags_fit(df: DataFrame, cols=NUMERIC, split: str = "split",
                      threshold: float = 0.05) -> DataFrame:
    """Per column: training missing share and whether it earns a `_missing` flag."""
    train = df.where(F.col(split) == "train")
    agg = train.agg(*[(F.count_if(F.col(c).isNull()) / F.count(F.lit(1))).alias(c) for c in cols])
    long = agg.unpivot([], list(cols), "column", "train_missing_share")
    flagged = F.coalesce(F.col("train_missing_share") > threshold, F.lit(False))
    return long.select(
        "column", "train_missing_share", flagged.alias("flagged"),
        F.when(flagged, F.concat(F.col("column"), F.lit("_missing"))).alias("flag_column"),
    )


def add_missing_flags(df: DataFrame, flagged_columns: list[str]) -> DataFrame:
    return df.withColumns({f"{c}_missing": F.col(c).isNull().cast("int") for c in flagged_columns})


def median_fit(df: DataFrame, cols=NUMERIC, split: str = "split") -> DataFrame:
    """One row: the exact training median of every column (gaps or not).

    Medians come from the distributed exact percentile (sketch bracket, then
    exact ranks inside it), so no column's values are gathered in one task.
    """
    train = df.where(F.col(split) == "train")
    long = train.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), "column", "x")
    med = exact_percentiles(long, "x", [0.5], ["column"])
    return med.agg(*[F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in cols])


def median_apply(df: DataFrame, medians: DataFrame, cols=NUMERIC) -> DataFrame:
    m = F.broadcast(medians.select(*[F.col(c).alias(f"_med_{c}") for c in cols]))
    out = df.crossJoin(m)
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in cols})
    return out.drop(*[f"_med_{c}" for c in cols])


def scaler_fit(df: DataFrame, cols, split: str = "split") -> DataFrame:
    """One row: training mean and population std per column (std 0 becomes 1)."""
    train = df.where(F.col(split) == "train")
    aggs = []
    for c in cols:
        aggs.append(F.avg(c).alias(f"{c}__mean"))
        sd = F.stddev_pop(c)
        aggs.append(F.when((sd == 0) | sd.isNull(), F.lit(1.0)).otherwise(sd).alias(f"{c}__std"))
    return train.agg(*aggs)


def scaler_apply(df: DataFrame, scaler: DataFrame, cols) -> DataFrame:
    out = df.crossJoin(F.broadcast(scaler))
    out = out.withColumns(
        {c: (F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__std") for c in cols}
    )
    return out.drop(*[f"{c}__{s}" for c in cols for s in ("mean", "std")])


def scaled_columns(cols) -> list[str]:
    """Columns that get standardized: all but flags (is_* and *_missing)."""
    return [c for c in cols if not (c.startswith("is_") or c.endswith("_missing"))]


def check_complete(df: DataFrame, cols, split: str = "split") -> DataFrame:
    """Per column: NULL-or-NaN counts per split and whether both are zero."""
    def bad(c):
        col = F.col(c)
        if df.schema[c].dataType.typeName() in ("double", "float"):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    aggs = []
    for c in cols:
        aggs.append(F.count_if((F.col(split) == "train") & bad(c)).alias(f"{c}__train"))
        aggs.append(F.count_if((F.col(split) == "test") & bad(c)).alias(f"{c}__test"))
    row = df.agg(*aggs)
    parts = [
        row.select(F.lit(c).alias("column"), F.col(f"{c}__train").alias("n_missing_train"),
                   F.col(f"{c}__test").alias("n_missing_test"))
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", (F.col("n_missing_train") == 0) & (F.col("n_missing_test") == 0))


class IncompleteFeatures(ValueError):
    """A feature table still has missing values."""


def assert_complete(report: DataFrame) -> None:
    """Fail the job, naming the columns, when any column still has gaps."""
    failed = [r["column"] for r in report.where(~F.col("passed")).select("column").collect()]
    if failed:
        raise IncompleteFeatures("missing values remain in: " + ", ".join(sorted(failed)))
