"""Exact global ranks, running sums, top-k and percentiles without a single-task sort.

An ordered window with no PARTITION BY moves every row into one task.  Here
Spark deals the rows out by range, sorts each partition and numbers its rows;
a small table with the row count of every (group, partition) turns those
numbers into ranks.  The order ends with a unique key, so ties cannot pile up
in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.storage import cut_lineage

# monotonically_increasing_id keeps the partition above this many low bits.
_ROW_BITS = 33


def ordered_scan(
    df: DataFrame,
    order: list[str],
    group: list[str] | None = None,
    sums: dict[str, str] | None = None,
    rank_col: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Add a 1-based rank (and running sums) along `order` within each group.

    `order` columns are all ascending and must end with a unique key; negate
    a numeric column to rank it descending.  `sums` maps output column ->
    input column; each output is the sum of the input over this row and all
    rows before it in the same group.  `buckets` sets the number of ranges
    (default: Spark's number of shuffle partitions).
    """
    group = list(group or [])
    sums = dict(sums or {})
    keys = group + list(order)
    ranges = df.repartitionByRange(buckets, *keys) if buckets else df.repartitionByRange(*keys)
    # Stored once: a recomputed range shuffle could number the rows differently.
    placed = cut_lineage(ranges.sortWithinPartitions(*keys).withColumn(
        "_at", F.monotonically_increasing_id())).withColumn(
        "_bucket", F.shiftright("_at", _ROW_BITS))
    per_bucket = placed.groupBy(*group, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"),
        *[F.sum(src).alias(f"_s_{out}") for out, src in sums.items()])
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *group, "_bucket", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{out}").over(before), F.lit(0)).alias(f"_o_{out}") for out in sums],
    )
    running = Window.partitionBy(*group, "_bucket").orderBy("_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = placed.withColumns({f"_c_{out}": F.sum(src).over(running)
                                 for out, src in sums.items()}) if sums else placed
    # Groups are contiguous ranges: at most (groups + buckets) rows to broadcast.
    ranked = ranked.join(F.broadcast(offsets), [*group, "_bucket"])
    added = {rank_col: (F.col("_off") + F.col("_at") - F.col("_first") + 1).cast("long")}
    added |= {out: F.col(f"_o_{out}") + F.col(f"_c_{out}") for out in sums}
    return ranked.select(*[c for c in df.columns if c not in added],
                         *[c.alias(name) for name, c in added.items()])


def _binned(df: DataFrame, key: str, bins: int, key_range: tuple[float, float]) -> DataFrame:
    lo, hi = key_range
    b = F.floor((F.col(key) - F.lit(lo)) / F.lit(hi - lo) * bins)
    return df.withColumn("_bin", F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)).cast("int"))


def _cuts(hist: DataFrame, k, group: list[str]) -> DataFrame:
    """One row per group: the bin of its k-th row (`_cut`) and how many rows of
    that bin belong to the first k (`_need`), or `_whole` if it has at most k rows."""
    hist = hist.join(k, group) if isinstance(k, DataFrame) else hist.withColumn("_k", F.lit(int(k)))
    upto = Window.partitionBy(*group).orderBy("_bin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_upto", F.sum("_n").over(upto))
    reached = (F.col("_upto") >= F.col("_k")) & (F.col("_upto") - F.col("_n") < F.col("_k"))
    return cut_lineage(hist.groupBy(*group).agg(
        (F.sum("_n") <= F.max("_k")).alias("_whole"),
        F.max(F.when(reached, F.col("_bin"))).alias("_cut"),
        F.max(F.when(reached, F.col("_k") - F.col("_upto") + F.col("_n"))).alias("_need")))


def top_k_by_bins(df: DataFrame, key: str, order: list[str], k, group: list[str],
                  bins: int = 1024, key_range: tuple[float, float] = (0.0, 1.0)) -> DataFrame:
    """The first k rows of each group along `order`, without sorting the groups.

    `key` is a numeric column in `key_range` that orders rows like `order`
    does (ties allowed; `order` must end with a unique column).  `k` is a
    number, or a table (group..., _k) with one row per group.  A histogram of
    the key finds the bin in which each group reaches its k-th row; only that
    bin is ranked, which gives the k-th row itself.  The result is `df`
    filtered by one comparison with that row, so nothing else is stored.
    """
    binned = _binned(df, key, bins, key_range)
    cuts = _cuts(binned.groupBy(*group, "_bin").agg(F.count(F.lit(1)).alias("_n")), k, group)
    edge = _by_group(binned, cuts, group).where(
        ~F.col("_whole") & (F.col("_bin") == F.col("_cut"))).select(*group, *order, "_need")
    kth = ordered_scan(edge, order, group=group, rank_col="_r").where(
        F.col("_r") == F.col("_need")).select(*group, F.struct(*order).alias("_last"))
    limits = (cuts.join(kth, group, "left") if group else cuts.join(kth, how="left")).select(
        *group, "_whole", "_last")
    return _by_group(df, limits, group).where(
        F.col("_whole") | (F.struct(*order) <= F.col("_last"))).select(df.columns)


def top_k_totals(df: DataFrame, key: str, order: list[str], k: int, group: list[str],
                 sums: dict[str, str], by: list[str] | None = None, bins: int = 1024,
                 key_range: tuple[float, float] = (0.0, 1.0)) -> DataFrame:
    """Totals over the first k rows of each group, without returning those rows.

    Arguments are those of `top_k_by_bins`; `sums` maps output column -> input
    column and `by` splits each group's totals further.  The stored histogram
    carries the sums, so it answers for every bin before the k-th row's; only
    the rows of that one bin are looked up again and ranked.  Returns
    (group..., by..., n, sums...), without rows for groups when k is 0.
    """
    by = list(by or [])
    binned = _binned(df, key, bins, key_range)
    hist = cut_lineage(binned.groupBy(*group, "_bin", *by).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(src).alias(out) for out, src in sums.items()]))
    cuts = _cuts(hist.groupBy(*group, "_bin").agg(F.sum("n").alias("_n")), k, group)
    before = _by_group(hist, cuts, group).where(F.col("_whole") | (F.col("_bin") < F.col("_cut")))
    edge = _by_group(binned, cuts, group).where(~F.col("_whole") & (F.col("_bin") == F.col("_cut")))
    edge = edge.select("_need", *dict.fromkeys([*group, *order, *by, *sums.values()]))
    taken = ordered_scan(edge, order, group=group, rank_col="_r").where(F.col("_r") <= F.col("_need"))
    columns = [*group, *by, "n", *sums]
    parts = before.select(columns).unionByName(taken.select(
        *group, *by, F.lit(1).cast("long").alias("n"), *[F.col(src).alias(out) for out, src in sums.items()]))
    return parts.groupBy(*group, *by).agg(*[F.sum(c).alias(c) for c in ["n", *sums]])


def _by_group(df: DataFrame, per_group: DataFrame, group: list[str]) -> DataFrame:
    """Join a table with one row per group (a single row without groups)."""
    if group:
        return df.join(F.broadcast(per_group), group)
    return df.crossJoin(F.broadcast(per_group))


_SKETCH_ACCURACY = 10_000


def exact_percentiles(df: DataFrame, value: str, probs: list[float],
                      group: list[str] | None = None,
                      accuracy: int = _SKETCH_ACCURACY) -> DataFrame:
    """Exact percentiles with linear interpolation, without gathering a group.

    Spark's exact `percentile` buffers every value of a group in one task.
    Here rows are first counted per distinct value, so ties are one row.  A
    quantile sketch (rank error at most n / accuracy) brackets the two order
    statistics each percentile needs; values below the bracket only add to a
    count, and running counts over the values inside it give the exact ranks.
    Returns (group..., p, value); NULL values are ignored, and a group with no
    value gives no row.
    """
    group = list(group or [])
    v = df.select(*group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    margin = 3.0 / accuracy
    edges = sorted({min(1.0, max(0.0, p + s * margin)) for p in probs for s in (-1, 1)})
    sketch = v.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", edges, accuracy).alias("_edges"))
    # Up to twice the sketch accuracy the bracket is the whole group; above,
    # the sketch's rank error leaves it wide enough.
    small = F.col("_n") <= 2 * accuracy

    def bracket(p: float) -> Column:
        lo_i = edges.index(min(1.0, max(0.0, p - margin)))
        hi_i = edges.index(min(1.0, max(0.0, p + margin)))
        pos = (F.col("_n") - 1) * F.lit(float(p))
        return F.struct(
            F.lit(float(p)).alias("p"),
            F.when(small, F.lit(float("-inf"))).otherwise(F.col("_edges")[lo_i]).alias("_lo"),
            F.when(small, F.lit(float("inf"))).otherwise(F.col("_edges")[hi_i]).alias("_hi"),
            F.floor(pos).cast("long").alias("_k1"), F.ceil(pos).cast("long").alias("_k2"),
            (pos - F.floor(pos)).alias("_frac"))

    # One row per (group, percentile).
    brackets = sketch.select(*group, F.inline(F.array(*[bracket(p) for p in probs])))
    counts = v.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_c"))
    joined = _by_group(counts, brackets, group).where(F.col("_v") <= F.col("_hi"))
    # All values below the bracket become one row that carries their count.
    held = joined.groupBy(*group, "p", "_k1", "_k2", "_frac", F.when(
        F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_v")).agg(F.sum("_c").alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(*group, "p").orderBy(F.col("_v").asc_nulls_first())
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = held.withColumn("_end", upto)

    def at(rank: str) -> Column:
        inside = (F.col(rank) < F.col("_end")) & (F.col(rank) >= F.col("_end") - F.col("_c"))
        return F.max(F.when(inside, F.col("_v")))

    out = ranked.groupBy(*group, "p").agg(at("_k1").alias("_a"), at("_k2").alias("_b"),
                                          F.first("_frac").alias("_frac"))
    return out.select(*group, "p", (F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_frac"))
                      .alias("value"))
