"""Window operators: lags, trailing means and sums, and 7-day lookback counts.

Lags and trailing statistics run on day-level series, ordered by date.
The lookback count is ticket-level and is built to survive hot keys: it is
partitioned by (key, week) rather than by key alone, and counts with two
running sums instead of re-aggregating a sliding frame per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.text import or_unknown
from ticketlens.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, epoch_micros


def lag_columns(df: DataFrame, date_col: str, value: str, lags=(1, 2, 3, 7),
                keys=()) -> DataFrame:
    """Value k rows earlier (rows, not calendar days) for each k."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    return df.withColumns({f"lag{k}": F.lag(value, k).over(w) for k in lags})


def trailing_means(df: DataFrame, date_col: str, value: str, windows=(7, 14, 30),
                   include_current: bool = False, keys=(), prefix: str = "roll") -> DataFrame:
    """Mean of the w rows before each row (or ending at it); NULL until w rows exist."""
    cols = {}
    for w in windows:
        lo, hi = (-(w - 1), 0) if include_current else (-w, -1)
        frame = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(lo, hi)
        cols[f"{prefix}{w}"] = F.when(F.count(value).over(frame) == w, F.avg(value).over(frame))
    return df.withColumns(cols)


def trailing_sums(df: DataFrame, date_col: str, value: str, windows=(1, 2, 3, 4, 5),
                  keys=(), prefix: str = "sum") -> DataFrame:
    """Sum of the w rows ending at each row; NULL unless all w exist and are non-NULL."""
    cols = {}
    for w in windows:
        frame = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(-(w - 1), 0)
        cols[f"{prefix}{w}"] = F.when(F.count(value).over(frame) == w, F.sum(value).over(frame))
    return df.withColumns(cols)


def _keyed_times(tickets: DataFrame, keys: dict[str, str], ts: str) -> DataFrame:
    """(ticket_id, _t, kind, key): one row per ticket and key column; NULL keys are 'unknown'."""
    base = tickets.select(
        "ticket_id",
        epoch_micros(ts).alias("_t"),
        *[or_unknown(F.col(src)).alias(out) for out, src in keys.items()],
    ).where(F.col("_t").isNotNull())
    return base.unpivot(["ticket_id", "_t"], list(keys), "kind", "key")


def _bucket(time: Column, minutes: int) -> Column:
    return F.floor(time / F.lit(minutes * 60 * MICROS_PER_SECOND))


def bucket_counts(tickets: DataFrame, keys: dict[str, str], ts: str = "opened_at", bucket_minutes: int = 60) -> DataFrame:
    """(kind, key, bucket, n): tickets of each key in each stretch of time."""
    return (_keyed_times(tickets, keys, ts).groupBy("kind", "key", _bucket(F.col("_t"), bucket_minutes).alias("bucket"))
            .agg(F.count("*").alias("n")))


def lookback_counts(tickets: DataFrame, keys: dict[str, str], ts: str = "opened_at",
                    days: int = 7, targets: DataFrame | None = None,
                    bucket_minutes: int = 60, counts: DataFrame | None = None) -> DataFrame:
    """Per ticket and key: other tickets with the same key opened in [t - days, t).

    `keys` maps an output column to a key column (NULL keys become 'unknown').

    The count is (tickets before t) minus (tickets before t - days).  Each
    ticket gives one event at t and one probe at t - days, two rows at any
    size.  Both count the tickets before them within a small (key, time)
    bucket and add the running total of the key's earlier buckets, which is
    bounded by the calendar.  Any `bucket_minutes` gives the same counts.

    With `targets` given (a ticket_id column), counts are returned only for
    those tickets; of the others, only those in the same buckets as a target's
    two times are compared with it.  `counts` are the `bucket_counts` of all
    tickets, for callers that keep them stored.
    """
    if counts is None:
        counts = bucket_counts(tickets, keys, ts, bucket_minutes)
    place = ["kind", "key", "bucket"]
    both = F.explode(F.array(
        F.struct(F.col("_t").alias("at"), F.lit(1).alias("opened")),
        F.struct((F.col("_t") - F.lit(days * MICROS_PER_DAY)).alias("at"), F.lit(0).alias("opened"))))
    events = (_keyed_times(tickets, keys, ts).select("ticket_id", "kind", "key", both.alias("e"))
              .select("ticket_id", "kind", "key", "e.at", "e.opened", _bucket(F.col("e.at"), bucket_minutes).alias("bucket")))
    if targets is not None:
        asked = events.join(targets.select("ticket_id").distinct(), "ticket_id", "left_semi").select(*place).distinct()
        events = events.join(asked, place, "left_semi")
    earlier_buckets = (Window.partitionBy("kind", "key").orderBy("bucket")
                       .rowsBetween(Window.unboundedPreceding, -1))
    totals = (counts.select(*place, "n").unionByName(events.select(*place, F.lit(0).cast("long").alias("n")))
              .groupBy(*place).agg(F.sum("n").alias("n"))
              .select(*place, F.coalesce(F.sum("n").over(earlier_buckets), F.lit(0)).alias("earlier")))
    within = Window.partitionBy(*place).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    counted = events.withColumn("inside", F.coalesce(F.sum("opened").over(within), F.lit(0)))
    if targets is not None:
        counted = counted.join(targets.select("ticket_id"), "ticket_id", "left_semi")
    before = F.col("inside") + F.col("earlier")
    signed = F.when(F.col("opened") == 1, before).otherwise(-before)
    return counted.join(totals, place).groupBy("ticket_id").agg(
        *[F.sum(F.when(F.col("kind") == out, signed)).cast("long").alias(out) for out in keys])
