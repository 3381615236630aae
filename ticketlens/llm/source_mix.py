"""Interleave sources so that every stretch of the output has the target mix."""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.tables import table
from ticketlens.operators.ranking import ordered_scan

#: Documents in a block, and slots in one cycle of the schedule (about).
BLOCK_DOCS = 64
CYCLE_SLOTS = 2000


def cycle(parts: list[int]) -> list[int]:
    """Which source fills each slot of one cycle of sum(parts) slots.

    Block i of a source with a of W parts may start at floor(i W / a) and must
    be done by ceil((i + 1) W / a).  Among the blocks that may start, the one
    with the earliest deadline goes first.  One slot serves one block and the
    shares add up to 1, so every deadline is met: after any number of slots a
    source is less than one block away from its exact share, and after a whole
    cycle not at all, so the cycle repeats.
    """
    total, slots = sum(parts), []
    waiting = [(0, s, 0) for s, a in enumerate(parts) if a]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    for now in range(total):
        while waiting and waiting[0][0] <= now:
            _, s, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(i + 1) * total // parts[s]), s, i))
        _, s, i = heapq.heappop(ready)
        slots.append(s)
        if i + 1 < parts[s]:
            heapq.heappush(waiting, ((i + 1) * total // parts[s], s, i + 1))
    return slots


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, source: str = "source",
                block_docs: int = BLOCK_DOCS, cycle_slots: int = CYCLE_SLOTS, seed: int = 7) -> DataFrame:
    """Put all documents in an order that mixes their sources to `weights`.

    Returns every input row with three columns more (which replace input
    columns of these names): `mix_slot`, the slot of the row's block;
    `mix_rank`, which orders rows within a slot; `in_ratio`, true as long as
    no source has run out, the stretch in which all weights hold.  Reading by
    (mix_slot, mix_rank) gives the mix.

    `weights` names a positive weight for each source; a source it leaves out
    gets the smallest weight given, so nothing is dropped.  Without `weights`
    a source weighs as the square root of its number of documents, which
    lifts small sources.  Weights are rounded to parts of about `cycle_slots`,
    one at least.  A null source is a source of its own.  The rows of a source
    are numbered in the order of a hash and cut into blocks of exactly
    `block_docs` rows; only its last block may hold fewer.  An empty table
    stays empty.

    Only the number of documents of each source reaches the driver; rows are
    numbered range by range, so no task sees a whole source.
    """
    spark = docs.sparkSession
    counts = {r["s"]: r["n"] for r in docs.groupBy(F.col(source).alias("s")).agg(F.count("*").alias("n")).collect()}
    names = sorted(counts, key=lambda s: (s is None, s))
    rest = min(weights.values()) if weights else None
    share = [(weights.get(s, rest) if weights else math.sqrt(counts[s])) for s in names]
    parts = [max(1, round(w / sum(share) * cycle_slots)) for w in share]
    slots: list[list[int]] = [[] for _ in names]
    for slot, s in enumerate(cycle(parts)):
        slots[s].append(slot)
    blocks = [-(-counts[s] // block_docs) for s in names]
    total = sum(parts)
    ends = min((n // a * total + at[n % a] for n, a, at in zip(blocks, parts, slots)), default=0)
    plan = spark.createDataFrame(
        list(zip(range(len(names)), names, parts, slots)), "place int, mix_source string, parts long, slots array<long>")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("mix_slot", "mix_rank", "in_ratio")])
    # Maps have no hash in Spark.  Rows that hash alike are told apart by where they stand in the input.
    hashed = [F.col("row").getField(f.name) for f in docs.schema if "map<" not in f.dataType.simpleString()
              and f.name not in ("mix_slot", "mix_rank", "in_ratio")]
    rows = docs.select(whole.alias("row")).withColumns({"mix_rank": F.xxhash64(F.lit(seed), *hashed), "copy": F.monotonically_increasing_id()})
    # The plan has one row for each source, as many as were counted on the driver.
    placed = rows.join(F.broadcast(plan.select("place", "mix_source")),
                       F.col("row").getField(source).eqNullSafe(F.col("mix_source"))).select("row", "mix_rank", "copy", "place")
    ranked = ordered_scan(placed, ["mix_rank", "copy"], group=["place"]).join(F.broadcast(plan), "place")
    block = F.floor((F.col("rank") - 1) / block_docs)
    slot = F.floor(block / F.col("parts")) * total + F.get("slots", (block % F.col("parts")).cast("int"))
    return (ranked.withColumn("mix_slot", slot).withColumn("in_ratio", F.col("mix_slot") < ends)
            .select("row.*", "mix_slot", "mix_rank", "in_ratio"))


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The mixed rows in reading order, range by range."""
    return mixed.repartitionByRange("mix_slot", "mix_rank").sortWithinPartitions("mix_slot", "mix_rank")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in an order that mixes the sources by the square root of
    their sizes."""
    return in_mix_order(mix_sources(table(spark, data_dir, "documents")))
