"""Exact-size, repeatable samples and fold assignment.

Randomness is a hash of (seed, ticket_id), so results do not depend on how
the data is partitioned, and exact sizes come from distributed ranks
(`ordered_scan`), never from a collect or a single-task sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.hashing import uniform_hash
from ticketlens.operators.ranking import ordered_scan, top_k_by_bins


def sample_n(df: DataFrame, n: int, seed: int = 42, key: str = "ticket_id") -> DataFrame:
    """Exactly min(n, N) distinct rows, every row equally likely, fixed by seed.

    The n rows with the smallest hash draw are taken from a histogram of the
    draws; only the rows of the bin holding the n-th draw are ranked.
    """
    cols = df.columns
    keyed = df.withColumn("_u", uniform_hash(seed, key))
    return top_k_by_bins(keyed, "_u", ["_u", key], n, []).select(*cols)


def stratum_quotas(counts: list[tuple], m: int) -> dict:
    """Largest-remainder quotas summing to m; counts is [(stratum, N_s)] sorted by stratum."""
    total = sum(c for _, c in counts)
    if total == 0:
        return {s: 0 for s, _ in counts}
    base = {s: (m * c) // total for s, c in counts}
    # Largest remainder first; ties by stratum ascending.
    order = sorted(counts, key=lambda sc: (-((m * sc[1]) % total), sc[0]))
    short = m - sum(base.values())
    for s, _ in order[:short]:
        base[s] += 1
    return base


def stratified_sample(labels: DataFrame, n: int = 50_000, seed: int = 42,
                      strata=("year", "resolved"), key: str = "ticket_id") -> DataFrame:
    """Exactly min(n, N) rows, proportional by stratum with largest remainders.

    Only the per-stratum counts (one row per stratum) reach the driver.
    """
    strata = list(strata)
    counts = [
        (tuple(r[s] for s in strata), int(r["c"]))
        for r in labels.groupBy(*strata).agg(F.count(F.lit(1)).alias("c")).orderBy(*strata).collect()
    ]
    total = sum(c for _, c in counts)
    m = min(n, total)
    quotas = stratum_quotas(counts, m)
    quota_rows = [(*s, q) for s, q in quotas.items()]
    spark = labels.sparkSession
    schema_fields = ", ".join(
        [f"`{s}` {labels.schema[s].dataType.simpleString()}" for s in strata] + ["_quota long"]
    )
    quota_df = spark.createDataFrame(quota_rows, schema_fields) if quota_rows else None
    keyed = labels.withColumn("_u", uniform_hash(seed, key))
    if quota_df is None:
        return keyed.limit(0).select(key, *strata)
    # Each stratum's quota of smallest hash draws, from one histogram per stratum.
    quotas_k = quota_df.withColumnRenamed("_quota", "_k").where(F.col("_k") > 0)
    picked = top_k_by_bins(keyed, "_u", ["_u", key], quotas_k, strata)
    return picked.select(key, *strata)


def assign_folds(df: DataFrame, k: int = 5, seed: int = 42, stratify: str | None = "resolved",
                 key: str = "ticket_id") -> DataFrame:
    """Fold 0..k-1 per row; within each stratum, fold sizes differ by at most 1."""
    keyed = df.withColumn("_u", uniform_hash(seed, key))
    group = [stratify] if stratify else []
    ranked = ordered_scan(keyed, ["_u", key], group=group, rank_col="_r")
    return ranked.withColumn("fold", F.pmod(F.col("_r") - 1, F.lit(k)).cast("int")).drop("_u", "_r")
