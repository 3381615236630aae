"""Budgeted prioritization: score components, priority score, queue and reports.

All rescaling is min-max over the batch being scored, computed as a one-row
aggregate and broadcast back.  Selecting the top fraction uses exact
distributed ranks; random selection and weight scenarios fan the (narrow)
scored table out by draw or scenario and rank within each group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.hashing import uniform_hash
from ticketlens.storage import cut_lineage
from ticketlens.operators.demand import histogram
from ticketlens.operators.joins import sized_lookup
from ticketlens.operators.ranking import exact_percentiles, ordered_scan, top_k_totals

DEFAULT_WEIGHTS = {"w_delay": 0.40, "w_urgency": 0.20, "w_equity": 0.25, "w_context": 0.15}
COMPONENTS = {"w_delay": "p_delay", "w_urgency": "urgency", "w_equity": "equity",
              "w_context": "context"}


def queue_size(n: int, budget: float) -> int:
    """floor(n x budget), robust to binary rounding of the product."""
    return int(math.floor(n * budget + 1e-9))


def _rescale(x: F.Column, lo: str, hi: str, constant: float) -> F.Column:
    return F.when(F.col(hi) == F.col(lo), F.lit(constant)).otherwise(
        (x - F.col(lo)) / (F.col(hi) - F.col(lo))
    )


def min_max(df: DataFrame, cols: dict[str, F.Column], constant: float = 0.5) -> DataFrame:
    """Add each expression rescaled to [0, 1] over all rows (constant when max = min)."""
    tmp = df.withColumns({f"_x_{k}": v for k, v in cols.items()})
    aggs = []
    for k in cols:
        aggs += [F.min(f"_x_{k}").alias(f"_lo_{k}"), F.max(f"_x_{k}").alias(f"_hi_{k}")]
    bounds = F.broadcast(tmp.agg(*aggs))
    out = tmp.crossJoin(bounds)
    out = out.withColumns({k: _rescale(F.col(f"_x_{k}"), f"_lo_{k}", f"_hi_{k}", constant)
                           for k in cols})
    return out.drop(*[c for k in cols for c in (f"_x_{k}", f"_lo_{k}", f"_hi_{k}")])


def priority_components(scored: DataFrame) -> DataFrame:
    """p_delay, urgency, equity and context for each scored ticket."""
    first = min_max(
        scored.select("ticket_id", "y_proba", "subtype_encoded", "district_rate",
                      "precipitation_sum", "is_extreme_rain", "is_extreme_heat"),
        {"urgency": 1 - F.col("subtype_encoded"), "equity": 1 - F.col("district_rate"),
         "_precip": F.col("precipitation_sum")},
    )
    raw_ctx = (0.35 * F.col("is_extreme_rain") + 0.35 * F.col("is_extreme_heat")
               + 0.30 * F.col("_precip"))
    second = min_max(first, {"context": raw_ctx})
    return second.select("ticket_id", (1 - F.col("y_proba")).alias("p_delay"), "urgency",
                         "equity", "context")


def equity_from_rates(tickets: DataFrame, rates: DataFrame) -> DataFrame:
    """Equity from a (district_id, rate) table; unknown districts get the plain mean rate."""
    rates = sized_lookup(rates.select("district_id", "rate"))
    mean_rate = rates.agg(F.avg("rate").alias("_mean_rate"))
    t = tickets.join(rates, "district_id", "left")
    t = t.crossJoin(F.broadcast(mean_rate)).withColumn("rate", F.coalesce("rate", "_mean_rate"))
    t = min_max(t, {"equity": 1 - F.col("rate")})
    return t.select("ticket_id", "district_id", "rate", "equity")


def weighted_raw(weights: dict[str, float] | None = None) -> F.Column:
    w = {**DEFAULT_WEIGHTS, **(weights or {})}
    return sum(F.lit(float(w[k])) * F.col(c) for k, c in COMPONENTS.items())


def priority_score(components: DataFrame, weights: dict | None = None) -> DataFrame:
    """raw = weighted sum; priority_score = raw rescaled to [0, 1] (0 when constant)."""
    with_raw = components.withColumn("raw", weighted_raw(weights))
    return min_max(with_raw, {"priority_score": F.col("raw")}, constant=0.0).select(
        "ticket_id", "raw", "priority_score")


def rank_by_score(scores: DataFrame, score: str = "priority_score",
                  group: list[str] | None = None) -> DataFrame:
    """Exact rank by score rounded to 9 places (descending), then ticket_id."""
    keyed = scores.withColumn("_neg", -F.round(F.col(score), 9))
    return ordered_scan(keyed, ["_neg", "ticket_id"], group=group, rank_col="rank").drop("_neg")


def priority_queue(scores: DataFrame, budget: float = 0.20) -> DataFrame:
    n = scores.count()
    k = queue_size(n, budget)
    ranked = rank_by_score(scores)
    return ranked.where(F.col("rank") <= k).select("rank", "ticket_id", "priority_score")


def budget_metrics(queue: DataFrame, scored: DataFrame) -> DataFrame:
    totals = scored.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col("y_true") == 0).alias("n_delayed"))
    sel = queue.join(scored.select("ticket_id", "y_true"), "ticket_id").agg(
        F.count(F.lit(1)).alias("k"), F.count_if(F.col("y_true") == 0).alias("delayed_selected"))
    return totals.crossJoin(sel).select(
        "n", "k", "n_delayed", "delayed_selected",
        F.try_divide(F.col("delayed_selected").cast("double"), F.col("k")).alias("precision"),
        F.try_divide(F.col("delayed_selected").cast("double"), F.col("n_delayed")).alias("recall"),
    )


def random_draws(scored: DataFrame, k: int, draws: int = 100, seed: int = 42) -> DataFrame:
    """What each draw 1..draws picks when it takes exactly k tickets, uniformly
    and without replacement: (draw, planning_area, n, n_delayed).

    The draw is a hash of (seed, draw, ticket_id); each draw takes its k smallest.
    """
    narrow = scored.select("ticket_id", "planning_area", (F.col("y_true") == 0).cast("int").alias("_delayed"))
    fan = narrow.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
    fan = fan.withColumn("_u", uniform_hash(seed, F.col("draw"), F.col("ticket_id")))
    # Few bins: the histogram has a row per draw, bin and planning area.
    return top_k_totals(fan, "_u", ["_u", "ticket_id"], k, ["draw"], {"n_delayed": "_delayed"},
                        by=["planning_area"], bins=64)


def random_baseline(scored: DataFrame, budget: float = 0.20, draws: int = 100,
                    seed: int = 42, drawn: DataFrame | None = None) -> DataFrame:
    """Mean and 95% range of precision and recall over random queues (`random_draws`)."""
    n = scored.count()
    k = queue_size(n, budget)
    drawn = drawn if drawn is not None else random_draws(scored, k, draws, seed)
    n_delayed = scored.agg(F.count_if(F.col("y_true") == 0).alias("_d"))
    per_draw = drawn.groupBy("draw").agg(F.sum("n_delayed").alias("_picked"))
    per_draw = per_draw.crossJoin(n_delayed).select(
        (F.col("_picked") / F.lit(float(k))).alias("precision") if k else F.lit(None).alias(
            "precision"),
        F.try_divide(F.col("_picked").cast("double"), F.col("_d")).alias("recall"),
    )
    return per_draw.agg(
        F.lit(draws).alias("draws"), F.lit(k).cast("long").alias("k"),
        F.avg("precision").alias("mean_precision"), F.avg("recall").alias("mean_recall"),
        F.percentile("precision", 0.025).alias("precision_p025"),
        F.percentile("precision", 0.975).alias("precision_p975"),
        F.percentile("recall", 0.025).alias("recall_p025"),
        F.percentile("recall", 0.975).alias("recall_p975"),
    )


def territorial_coverage(scored: DataFrame, queue: DataFrame, drawn: DataFrame,
                         draws: int = 100) -> DataFrame:
    """Planning areas that the queue reaches, against the mean over random queues."""
    total = scored.agg(F.count_distinct("planning_area").alias("n_areas_total"))
    in_queue = queue.join(scored.select("ticket_id", "planning_area"), "ticket_id").agg(
        F.count_distinct("planning_area").alias("n_areas_selected"))
    per_draw = drawn.groupBy("draw").agg(F.count("planning_area").alias("_a"))
    rnd = per_draw.agg((F.sum("_a") / F.lit(float(draws))).alias("random_mean"))
    return total.crossJoin(in_queue).crossJoin(rnd).select(
        F.col("n_areas_total").cast("long"), F.col("n_areas_selected").cast("long"),
        "random_mean")


def strategy_comparison(budget: DataFrame, baseline: DataFrame, coverage: DataFrame) -> DataFrame:
    j = budget.crossJoin(baseline).crossJoin(coverage)
    return j.select(
        F.col("precision").alias("score_precision"), F.col("recall").alias("score_recall"),
        F.col("mean_precision").alias("random_precision"),
        F.col("mean_recall").alias("random_recall"),
        F.try_divide(F.col("recall"), F.col("mean_recall")).alias("lift"),
        (F.col("precision") - F.col("mean_precision")).alias("precision_gain"),
        (F.col("recall") - F.col("mean_recall")).alias("recall_gain"),
        F.col("n_areas_selected").alias("coverage_score"),
        F.col("random_mean").alias("coverage_random"),
    )


def sensitivity_scenarios(grid=None, defaults: dict | None = None) -> list[dict]:
    """Each weight set to each grid value, the others rescaled to sum to 1 - v."""
    defaults = defaults or DEFAULT_WEIGHTS
    grid = grid if grid is not None else [round(0.05 * i, 2) for i in range(13)]
    names = list(defaults)
    rows = []
    for name in names:
        others = [o for o in names if o != name]
        rest = sum(defaults[o] for o in others)
        for v in grid:
            w = {name: v}
            for o in others:
                w[o] = (1 - v) * defaults[o] / rest if rest > 0 else (1 - v) / len(others)
            rows.append({"weight": name, "v": float(v), **w})
    return rows


def weight_sensitivity(components: DataFrame, scored: DataFrame, budget: float = 0.20,
                       grid=None) -> DataFrame:
    """Recall at the budget for each weight scenario (52 by default)."""
    spark = components.sparkSession
    rows = sensitivity_scenarios(grid)
    names = list(DEFAULT_WEIGHTS)
    n = components.count()
    k = queue_size(n, budget)
    # Narrow per-ticket table read by every pass below: materialize it once.
    base = cut_lineage(components.join(scored.select("ticket_id", "y_true"), "ticket_id"))
    # Each scenario's min and max raw score in one pass over the tickets: one
    # pair of aggregates per scenario, no fan-out needed.
    exprs = []
    for i, r in enumerate(rows):
        raw_i = sum(F.lit(float(r[n_])) * F.col(c) for n_, c in COMPONENTS.items())
        exprs += [F.min(raw_i).alias(f"lo{i}"), F.max(raw_i).alias(f"hi{i}")]
    b = base.agg(*exprs).first()
    scen = spark.createDataFrame(
        [(r["weight"], r["v"], *[float(r[n]) for n in names], b[f"lo{i}"], b[f"hi{i}"])
         for i, r in enumerate(rows)],
        "weight string, v double, " + ", ".join(f"{n} double" for n in names)
        + ", _lo double, _hi double",
    )
    # Scenario table: one row per scenario (52), shipped to every task.
    fan = base.crossJoin(F.broadcast(scen))
    raw = sum(F.col(n_) * F.col(c) for n_, c in COMPONENTS.items())
    fan = fan.withColumn("raw", raw)
    fan = fan.withColumn("priority_score", F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0))
                         .otherwise((F.col("raw") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))))
    keyed = fan.select("weight", "v", "ticket_id", (F.col("y_true") == 0).cast("int").alias("_delayed"),
                       (-F.round(F.col("priority_score"), 9)).alias("_neg"))
    rec = top_k_totals(keyed, "_neg", ["_neg", "ticket_id"], k, ["weight", "v"], {"_picked": "_delayed"},
                       key_range=(-1.0, 0.0))
    d = base.agg(F.count_if(F.col("y_true") == 0).alias("_d"))
    rec = rec.crossJoin(d).select("weight", "v", F.try_divide(
        F.col("_picked").cast("double"), F.col("_d")).alias("recall"))
    out = scen.join(rec, ["weight", "v"], "left")
    return out.select("weight", "v", *names, "recall")


def score_distribution(components: DataFrame, scores: DataFrame, scored: DataFrame,
                       bins: int = 50) -> DataFrame:
    # Read by the histogram and by both percentiles: join the tickets once.
    j = cut_lineage(components.join(scores.select("ticket_id", "priority_score"), "ticket_id").join(
        scored.select("ticket_id", "y_true"), "ticket_id"))
    series = j.select(
        F.explode(F.array(
            F.struct(F.lit("urgency").alias("series"), F.col("urgency").alias("x")),
            F.struct(F.lit("equity").alias("series"), F.col("equity").alias("x")),
            F.struct(F.lit("context").alias("series"), F.col("context").alias("x")),
            F.struct(F.lit("p_delay").alias("series"), F.col("p_delay").alias("x")),
            F.struct(F.when(F.col("y_true") == 1, F.lit("score_resolved"))
                     .otherwise(F.lit("score_delayed")).alias("series"),
                     F.col("priority_score").alias("x")),
        )).alias("s")
    ).select("s.series", "s.x")
    h = histogram(series, "x", bins, by="series")
    med = exact_percentiles(series, "x", [0.5], ["series"]).select(
        "series", F.col("value").alias("series_median"))
    p80 = exact_percentiles(j, "priority_score", [0.8]).select(
        F.col("value").alias("score_p80"))
    return h.join(med, "series").crossJoin(F.broadcast(p80)).select(
        "series", "bin", "bin_low", "bin_high", "n", "series_median", "score_p80")


def gain_curve(scores: DataFrame, scored: DataFrame) -> DataFrame:
    j = scores.select("ticket_id", "priority_score").join(
        scored.select("ticket_id", (F.col("y_true") == 0).cast("long").alias("_del")), "ticket_id")
    ranked = ordered_scan(j.withColumn("_neg", -F.round("priority_score", 9)),
                          ["_neg", "ticket_id"], sums={"_cum": "_del"}, rank_col="i")
    totals = j.agg(F.count(F.lit(1)).alias("_n"), F.sum("_del").alias("_d"))
    return ranked.crossJoin(F.broadcast(totals)).select(
        "i", "ticket_id", (F.col("i") / F.col("_n")).alias("share_selected"),
        F.when(F.col("_d") > 0, F.col("_cum") / F.col("_d")).alias("share_delayed"),
    )
