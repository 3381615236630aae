"""Correlations, rank statistics and normal Q-Q points.

All inputs here are day-level tables (one row per day, or per day x series),
so windows partitioned by series are small.  p-values come from the Arrow
UDFs in `ticketlens.functions.stats`, applied to the result rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.stats import correlation_p_value, normal_p_value, normal_quantile


def average_rank(value: str, by: list[str]) -> F.Column:
    """1-based rank in which tied values share the mean of their ranks."""
    order = Window.partitionBy(*by).orderBy(F.col(value))
    ties = Window.partitionBy(*by, value)
    return F.rank().over(order) + (F.count(F.lit(1)).over(ties) - 1) / 2.0


def guarded_pearson(x: str, y: str) -> F.Column:
    """Pearson r that is NULL (not an error) for constant input or n < 2."""
    sx, sy = F.stddev_pop(x), F.stddev_pop(y)
    r = F.try_divide(F.covar_pop(x, y), sx * sy)
    return F.when((F.count(x) >= 2) & (sx > 0) & (sy > 0), r)


def complete_pairs(long: DataFrame, x: str, y: str) -> DataFrame:
    """Flag rows that have both values in `_pair`; the others lose both."""
    both = long.withColumn("_pair", F.col(x).isNotNull() & F.col(y).isNotNull())
    return both.withColumns({c: F.when(F.col("_pair"), F.col(c)) for c in (x, y)})


def grouped_correlations(long: DataFrame, by: list[str], x: str = "x", y: str = "y",
                         min_n: int = 2) -> DataFrame:
    """Pearson and Spearman r per group over rows where both values are present.

    Ranks for Spearman are average ranks taken within each group's complete
    rows.  A group without any complete row keeps its row, with n = 0.
    """
    pairs = complete_pairs(long, x, y)
    among = [*by, "_pair"]
    ranked = pairs.withColumns({
        "_rx": F.when(F.col("_pair"), average_rank(x, among)),
        "_ry": F.when(F.col("_pair"), average_rank(y, among))})
    agg = ranked.groupBy(*by).agg(
        F.count_if("_pair").alias("n"),
        guarded_pearson(x, y).alias("pearson"),
        guarded_pearson("_rx", "_ry").alias("spearman"),
    )
    ok = F.col("n") >= min_n

    def clamp(c: str) -> F.Column:
        # greatest/least skip NULLs, so NULL is passed through explicitly.
        v = F.col(c)
        return F.when(ok & v.isNotNull(), F.least(F.greatest(v, F.lit(-1.0)), F.lit(1.0)))

    return agg.select(*by, "n", clamp("pearson").alias("pearson"),
                      clamp("spearman").alias("spearman"))


def correlation_matrix(daily: DataFrame, variables: list[str], key: str = "date") -> DataFrame:
    """Long-form matrix: one row per ordered pair (var_x, var_y), pairwise complete."""
    long = daily.select(key, *[F.col(v).cast("double").alias(v) for v in variables]).unpivot(
        key, variables, "var", "value"
    )
    lx = long.select(key, F.col("var").alias("var_x"), F.col("value").alias("x"))
    ly = long.select(key, F.col("var").alias("var_y"), F.col("value").alias("y"))
    pairs = lx.join(ly, key)
    out = grouped_correlations(pairs, ["var_x", "var_y"])
    grid = (
        lx.select("var_x").distinct().crossJoin(ly.select("var_y").distinct())
    )
    return grid.join(out, ["var_x", "var_y"], "left").select(
        "var_x", "var_y", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "pearson", "spearman"
    )


def with_t_p_values(df: DataFrame, r_col: str, p_col: str, n_col: str = "n") -> DataFrame:
    return df.withColumn(p_col, correlation_p_value(F.col(r_col), F.col(n_col)))


def series_weather_correlations(series: DataFrame, weather_days: DataFrame, variables: list[str],
                                series_col: str, value_col: str) -> DataFrame:
    """Per (series, variable): n, Pearson and Spearman r with two-sided t p-values.

    r and p are NULL when n < 3 or a side is constant; every series has a row
    for every variable, also one that was never measured.
    """
    w = weather_days.select("date", *variables).unpivot("date", variables, "variable", "y")
    pairs = series.select("date", series_col, F.col(value_col).cast("double").alias("x"), F.explode(
        F.array(*[F.lit(v) for v in variables])).alias("variable")).join(
        F.broadcast(w), ["date", "variable"], "left")
    out = grouped_correlations(pairs, [series_col, "variable"], min_n=3)
    out = out.withColumnRenamed("pearson", "pearson_r").withColumnRenamed("spearman", "spearman_r")
    out = with_t_p_values(out, "pearson_r", "pearson_p")
    out = with_t_p_values(out, "spearman_r", "spearman_p")
    return out


def mann_whitney(classes: DataFrame, group: str, value: str, baseline: str,
                 compared: list[str]) -> DataFrame:
    """Two-sided Mann-Whitney U of each compared group against the baseline group.

    u is the baseline's statistic; z has tie and continuity corrections; the
    test is always the normal approximation.
    """
    base = classes.where(F.col(group) == baseline).select(F.col(value).cast("double").alias("v"))
    cmp = classes.where(F.col(group).isin(compared)).select(
        F.col(group).alias("cls"), F.col(value).cast("double").alias("v")
    )
    present = cmp.select("cls").distinct()
    pooled = present.crossJoin(base).withColumn("is_base", F.lit(True)).unionByName(
        cmp.withColumn("is_base", F.lit(False))
    )
    ranked = pooled.withColumn("r", average_rank("v", ["cls"]))
    sums = ranked.groupBy("cls").agg(
        F.count_if("is_base").alias("n1"),
        F.count_if(~F.col("is_base")).alias("n2"),
        F.sum(F.when(F.col("is_base"), F.col("r"))).alias("r1"),
        F.avg(F.when(F.col("is_base"), F.col("v"))).alias("mean_baseline"),
        F.avg(F.when(~F.col("is_base"), F.col("v"))).alias("mean_class"),
    )
    ties = (
        pooled.groupBy("cls", "v").agg(F.count(F.lit(1)).cast("double").alias("t"))
        .groupBy("cls").agg(F.sum(F.col("t") ** 3 - F.col("t")).alias("tie_sum"))
    )
    s = sums.join(ties, "cls")
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    u = F.col("r1") - n1 * (n1 + 1) / 2.0
    mu = n1 * n2 / 2.0
    var = n1 * n2 / 12.0 * ((n + 1) - F.col("tie_sum") / (n * (n - 1)))
    sigma = F.when(var > 0, F.sqrt(var))
    z = F.try_divide(F.col("u") - mu - 0.5 * F.signum(F.col("u") - mu), sigma)
    out = s.withColumn("u", u).withColumn("z", F.when(sigma.isNotNull(), z))
    out = out.withColumn("p", normal_p_value(F.col("z")))
    return out.select(
        F.col("cls").alias(group),
        F.col("n1").cast("long").alias("n_baseline"),
        F.col("n2").cast("long").alias("n_class"),
        "mean_baseline",
        "mean_class",
        "u",
        "z",
        "p",
        (F.col("p") < 0.05).alias("significant"),
    )


def qq_points(residuals: DataFrame, value: str = "residual") -> DataFrame:
    """Sorted residuals against normal quantiles at Filliben plotting positions.

    A day-level table, so a single ordered window is fine here.
    """
    w = Window.orderBy(F.col(value))
    n = F.count(F.lit(1)).over(Window.partitionBy())
    ranked = residuals.select(F.col(value).alias("residual")).withColumn(
        "i", F.row_number().over(w).cast("long")
    ).withColumn("n", n)
    last = F.pow(F.lit(0.5), 1.0 / F.col("n"))
    m = (
        F.when(F.col("i") == F.col("n"), last)
        .when(F.col("i") == 1, 1.0 - last)
        .otherwise((F.col("i") - 0.3175) / (F.col("n") + 0.365))
    )
    pts = ranked.withColumn("theoretical", normal_quantile(m))
    fit = pts.agg(
        F.regr_slope("residual", "theoretical").alias("slope"),
        F.regr_intercept("residual", "theoretical").alias("intercept"),
    )
    return pts.crossJoin(fit).select("i", "residual", "theoretical", "slope", "intercept")


def trend_lines(long: DataFrame, by: str, x: str, y: str) -> DataFrame:
    """Least-squares y = intercept + slope * x per group over complete pairs.

    NULL when there are at most 2 points or x is constant; a group without
    any complete pair has n = 0.
    """
    agg = complete_pairs(long, x, y).groupBy(by).agg(
        F.count_if("_pair").alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.stddev_pop(x).alias("_sx"),
    )
    ok = (F.col("n") > 2) & (F.col("_sx") > 0)
    return agg.select(by, "n", F.when(ok, F.col("slope")).alias("slope"),
                      F.when(ok, F.col("intercept")).alias("intercept"))
