"""Hand-worked cases for the operators, on small tables built here (all rows made up)."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from ticketlens.functions.text import fold
from ticketlens.operators import calendar, correlation, features as fx, metrics, priority
from ticketlens.operators.ranking import ordered_scan
from ticketlens.operators.sampling import assign_folds, sample_n, stratified_sample
from ticketlens.operators.windows import lookback_counts, trailing_means

APPROX = pytest.approx


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_fold_merges_spellings_but_not_missing_accents(spark):
    nfd = unicodedata.normalize("NFD", "Reclamação")
    df = spark.createDataFrame(
        [("RECLAMAÇÃO",), (" Reclamação ",), (nfd,), ("reclamacao",), ("   ",), (None,),
         ("a \t b",)], "s string")
    got = [r[0] for r in df.select(fold("s")).collect()]
    assert got == ["reclamação", "reclamação", "reclamação", "reclamacao", None, None, "a b"]


def _clean(spark, rows):
    return spark.createDataFrame(
        rows, "ticket_id string, opened_at timestamp_ntz, closed_at timestamp_ntz"
    ).withColumn("open_date", F.to_date("opened_at"))


def test_resolution_label_uses_elapsed_time(spark):
    t0 = ts("2023-03-01 10:00:00")
    rows = [
        ("a", t0, t0 + dt.timedelta(days=7)),
        ("b", t0, t0 + dt.timedelta(days=7, microseconds=1)),
        ("c", t0, t0 - dt.timedelta(hours=1)),
        ("d", t0, None),
    ]
    got = {r.ticket_id: r.resolved for r in fx.resolution_labels(_clean(spark, rows)).collect()}
    assert got == {"a": 1, "b": 0, "c": 1}
    late = {r.ticket_id: r.resolved
            for r in fx.resolution_labels(_clean(spark, rows), open="late").collect()}
    assert late["d"] == 0


def test_calendar_parts(spark):
    df = spark.createDataFrame(
        [("a", ts("2023-01-01 00:00:00")), ("b", ts("2024-01-01 08:00:00")),
         ("c", ts("2024-01-01 18:00:00"))], "ticket_id string, opened_at timestamp_ntz")
    got = {r.ticket_id: r for r in calendar.calendar_features(df).collect()}
    assert (got["a"].weekday, got["a"].iso_week, got["a"].is_weekend) == (6, 52, 1)
    assert got["b"].is_business_hours == 1 and got["c"].is_business_hours == 0


def test_holiday_distance_as_of_both_ways(spark):
    hol = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 4, 21),)], "date date")
    dates = spark.createDataFrame(
        [(dt.date(2022, 12, 31),), (dt.date(2023, 1, 1),), (dt.date(2023, 1, 11),),
         (dt.date(2023, 4, 22),), (dt.date(2023, 1, 11),)], "open_date date")
    got = {r.open_date: (r.days_since_last_holiday, r.days_until_next_holiday)
           for r in calendar.holiday_distance(dates, hol).collect()}
    assert got == {dt.date(2022, 12, 31): (365, 1), dt.date(2023, 1, 1): (0, 0),
                   dt.date(2023, 1, 11): (10, 100), dt.date(2023, 4, 22): (1, 365)}


def test_lookback_window_is_half_open(spark):
    rows = [("1", "A", "2023-01-01 00:00:00"), ("2", "B", "2023-01-02 00:00:00"),
            ("3", "A", "2023-01-03 00:00:00"), ("4", "A", "2023-01-03 00:00:00"),
            ("5", "A", "2023-01-08 00:00:00"), ("6", "A", "2023-01-08 00:00:01")]
    df = spark.createDataFrame([(i, k, ts(t)) for i, k, t in rows],
                               "ticket_id string, key string, opened_at timestamp_ntz")
    for minutes in (60, 1, 11, 1000, 10080, 99999):  # most do not divide seven days
        got = {r.ticket_id: r.n
               for r in lookback_counts(df, {"n": "key"}, bucket_minutes=minutes).collect()}
        assert [got[str(i)] for i in range(1, 7)] == [0, 0, 1, 1, 3, 3], minutes


def test_trailing_mean_excludes_current_by_default(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, d), float(d)) for d in range(1, 5)],
                               "date date, v double")
    a = [r.roll3 for r in trailing_means(df, "date", "v", (3,)).orderBy("date").collect()]
    b = [r.roll3 for r in trailing_means(df, "date", "v", (3,), include_current=True)
         .orderBy("date").collect()]
    assert a == [None, None, None, 2.0] and b == [None, None, 2.0, 3.0]


def test_median_quantile_and_population_std(spark):
    df = spark.createDataFrame([("train", float(v)) for v in (1, 2, 3, 10)], "split string, x double")
    med = fx.median_fit(df, ["x"]).first()["x"]
    sd = fx.scaler_fit(df, ["x"]).first()["x__std"]
    p95 = df.agg(F.percentile("x", 0.95)).first()[0]
    assert med == APPROX(2.5) and sd == APPROX(3.535534, abs=1e-6) and p95 == APPROX(8.95)


def test_pearson_and_spearman(spark):
    x, y = [1, 2, 2, 4, 5], [2, 1, 4, 4, 9]
    df = spark.createDataFrame([("g", float(a), float(b)) for a, b in zip(x, y)],
                               "g string, x double, y double")
    r = correlation.grouped_correlations(df, ["g"]).first()
    assert r.pearson == APPROX(0.839161, abs=1e-6) and r.spearman == APPROX(0.763158, abs=1e-6)
    const = spark.createDataFrame([("g", 1.0, float(b)) for b in y], "g string, x double, y double")
    r = correlation.grouped_correlations(const, ["g"]).first()
    assert r.pearson is None and r.spearman is None


def test_mann_whitney_with_ties(spark):
    rows = [("normal", v) for v in (10, 12, 12, 15, 18)] + [("holiday", v) for v in (8, 9, 12)]
    df = spark.createDataFrame(rows, "day_type string, total_tickets long")
    r = correlation.mann_whitney(df, "day_type", "total_tickets", "normal", ["holiday"]).first()
    assert (r.u, r.z, r.p) == (APPROX(13.0), APPROX(1.527525, abs=1e-6), APPROX(0.126630, abs=1e-6))


def _levels(spark, rows):
    cols = ["type", "subtype", "agency", "district_id", "admin_region_id", "planning_area",
            "subprefecture"]
    data = [(tid, y, f, *([lvl] * len(cols))) for tid, y, f, lvl in rows]
    return spark.createDataFrame(
        data, "ticket_id string, resolved int, fold int, " + ", ".join(f"{c} string" for c in cols))


def test_target_encoding_full_and_out_of_fold(spark):
    rows = [("1", 1, 0, "a"), ("2", 1, 1, "a"), ("3", 0, 2, "a"), ("4", 0, 3, "b"),
            ("5", 0, 4, "b"), ("6", 1, 5, "c")]
    train = _levels(spark, rows)
    mapping, prior = fx.target_encode_fit(train)
    test = _levels(spark, [("t1", 0, 0, "a"), ("t2", 0, 0, "b"), ("t3", 0, 0, "c"),
                           ("t4", 0, 0, "zz")])
    got = {r.ticket_id: r.value for r in fx.target_encode_apply(test, mapping, prior)
           .where("column = 'type'").collect()}
    assert got == {"t1": APPROX(0.538462, abs=1e-6), "t2": APPROX(0.416667, abs=1e-6),
                   "t3": APPROX(0.545455, abs=1e-6), "t4": APPROX(0.5)}
    oof = {r.ticket_id: r.value for r in fx.target_encode_oof(train)
           .where("column = 'type'").collect()}
    assert [oof[k] for k in "123456"] == [APPROX(0.5), APPROX(0.5), APPROX(0.583333, abs=1e-6),
                                          APPROX(0.454545, abs=1e-6), APPROX(0.454545, abs=1e-6),
                                          APPROX(0.5)]


SCORED = [(".9", 0.9, 1), (".8a", 0.8, 0), (".8b", 0.8, 1), (".6", 0.6, 1), (".4", 0.4, 0),
          (".2", 0.2, 0)]


def test_auc_average_precision_and_best_threshold(spark):
    df = spark.createDataFrame(SCORED, "ticket_id string, y_proba double, y_true int")
    assert metrics.roc_auc(df).first().auc == APPROX(0.833333, abs=1e-6)
    assert metrics.average_precision(df).first().ap == APPROX(0.805556, abs=1e-6)
    b = metrics.best_f1_threshold(df).first()
    assert b.best_threshold == APPROX(0.6) and b.best_f1 == APPROX(0.857143, abs=1e-6)
    roc = metrics.roc_curve(df).orderBy("threshold").first()
    assert (roc.fpr, roc.tpr) == (1.0, 1.0)


def _components(spark):
    rows = [("1", 0.9, 0.0, 0.0, 0.0), ("2", 0.5, 0.5, 1.0, 0.0), ("3", 0.2, 1.0, 0.5, 1.0),
            ("4", 0.6, 0.25, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "ticket_id string, p double, urgency double, equity double, "
                                     "context double")
    return df.select("ticket_id", (1 - F.col("p")).alias("p_delay"), "urgency", "equity",
                     "context")


def test_priority_score_and_budget(spark):
    comps = _components(spark)
    s = {r.ticket_id: r.priority_score for r in priority.priority_score(comps).collect()}
    assert [s[k] for k in "1234"] == [APPROX(0.0), APPROX(0.675497, abs=1e-6), APPROX(1.0),
                                      APPROX(0.225166, abs=1e-6)]
    scored = spark.createDataFrame([("1", 1), ("2", 1), ("3", 0), ("4", 0)],
                                   "ticket_id string, y_true int")
    queue = priority.priority_queue(priority.priority_score(comps), 0.5)
    assert [r.ticket_id for r in queue.orderBy("rank").collect()] == ["3", "2"]
    m = priority.budget_metrics(queue, scored).first()
    assert (m.precision, m.recall) == (0.5, 0.5)


def test_weight_scenarios_rescale_the_others():
    rows = priority.sensitivity_scenarios()
    assert len(rows) == 52
    r = next(x for x in rows if x["weight"] == "w_delay" and x["v"] == 0.6)
    assert [r["w_delay"], r["w_urgency"], r["w_equity"], r["w_context"]] == [
        APPROX(0.6), APPROX(0.133333, abs=1e-6), APPROX(0.166667, abs=1e-6), APPROX(0.1)]


def test_ordered_scan_matches_sorting_with_many_buckets_and_ties(spark):
    rows = [(f"id{i:04d}", float(i % 7), i % 3) for i in range(600)]
    df = spark.createDataFrame(rows, "ticket_id string, score double, g int").withColumn(
        "neg", -F.col("score")).withColumn("one", F.lit(1))
    got = ordered_scan(df, ["neg", "ticket_id"], group=["g"], sums={"c": "one"}, buckets=16)
    got = {r.ticket_id: (r["rank"], r.c) for r in got.collect()}
    for g in range(3):
        ordered = sorted([r for r in rows if r[2] == g], key=lambda r: (-r[1], r[0]))
        for i, r in enumerate(ordered, start=1):
            assert got[r[0]] == (i, i)


def test_exact_samples_and_folds(spark):
    df = spark.createDataFrame([(f"t{i}", 2023 + i % 2, int(i % 5 == 0)) for i in range(997)],
                               "ticket_id string, year int, resolved int")
    assert sample_n(df, 100).count() == 100
    assert sample_n(df, 5000).count() == 997
    s = stratified_sample(df, n=300)
    assert s.count() == 300 and s.select("ticket_id").distinct().count() == 300
    from ticketlens.operators.sampling import stratum_quotas

    counts = sorted(((r.year, r.resolved), r["count"])
                    for r in df.groupBy("year", "resolved").count().collect())
    got = {(r.year, r.resolved): r["count"] for r in s.groupBy("year", "resolved").count().collect()}
    assert got == {k: v for k, v in stratum_quotas(counts, 300).items() if v}
    folds = assign_folds(df.select("ticket_id", "resolved"), k=5)
    sizes = folds.groupBy("resolved", "fold").count().collect()
    for y in (0, 1):
        c = [r["count"] for r in sizes if r.resolved == y]
        assert max(c) - min(c) <= 1


def test_random_draws_take_the_k_smallest_hashes(spark):
    from ticketlens.functions.hashing import uniform_hash

    areas = ["north", "south", None, "east", "west"]
    scored = spark.createDataFrame([(f"t{i}", i % 2, areas[i % 5]) for i in range(200)],
                                   "ticket_id string, y_true int, planning_area string")
    hashed = scored.crossJoin(spark.range(1, 8).select(F.col("id").cast("int").alias("draw"))).withColumn(
        "u", uniform_hash(3, F.col("draw"), F.col("ticket_id"))).toPandas()
    for k in (0, 1, 40, 200, 500):
        want = {}
        for _, rows in hashed.sort_values(["u", "ticket_id"]).groupby("draw"):
            for r in rows.head(k).itertuples():
                n, late = want.get((r.draw, r.planning_area), (0, 0))
                want[r.draw, r.planning_area] = (n + 1, late + (r.y_true == 0))
        got = {(r.draw, r.planning_area): (r.n, r.n_delayed)
               for r in priority.random_draws(scored, k, draws=7, seed=3).collect()}
        assert got == want, k
        assert sum(n for n, _ in got.values()) == 7 * min(k, 200)


def test_top_k_by_bins_matches_sorting_with_ties(spark):
    from ticketlens.operators.ranking import top_k_by_bins

    rows = [(f"id{i:04d}", round((i * 37 % 11) / 10.0, 1), i % 4) for i in range(400)]
    df = spark.createDataFrame(rows, "ticket_id string, s double, g int").withColumn(
        "neg", -F.col("s"))
    for k in (1, 37, 100, 150):
        got = top_k_by_bins(df, "neg", ["neg", "ticket_id"], k, ["g"], bins=8,
                            key_range=(-1.0, 0.0))
        got = {(r.g, r.ticket_id) for r in got.collect()}
        want = set()
        for g in range(4):
            ordered = sorted([r for r in rows if r[2] == g], key=lambda r: (-r[1], r[0]))
            want |= {(g, r[0]) for r in ordered[:k]}
        assert got == want, k


def test_exact_percentiles_match_interpolated_order_statistics(spark):
    import numpy as np

    from ticketlens.operators.ranking import exact_percentiles

    rng = np.random.default_rng(4)
    vals = np.round(rng.exponential(size=3000), 2)  # many ties
    rows = [(int(i % 3), float(v)) for i, v in enumerate(vals)] + [(1, None)]
    df = spark.createDataFrame(rows, "g int, x double")
    probs = [0.0, 0.1, 0.5, 0.8, 0.95, 1.0]
    for accuracy in (10_000, 50, 200):  # small accuracies bracket a slice of each group
        got = {(r.g, r.p): r.value
               for r in exact_percentiles(df, "x", probs, ["g"], accuracy).collect()}
        for g in range(3):
            xs = vals[np.arange(len(vals)) % 3 == g]
            for p in probs:
                assert got[(g, p)] == APPROX(float(np.quantile(xs, p)), abs=1e-9)
    one = exact_percentiles(df.where("g = 0"), "x", [0.5]).first().value
    assert one == APPROX(float(np.quantile(vals[np.arange(len(vals)) % 3 == 0], 0.5)))
