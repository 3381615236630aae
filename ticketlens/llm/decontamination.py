"""Find documents that repeat benchmark items, word substitutions included."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.tables import table

#: Spaced seeds: words at 1 are hashed together, words at 0 may differ.  These are
#: all ways to place three words within six.  When 8 words or more, and half of the
#: item, are equal, some three of them in a row always stand that close: the seeds
#: miss no place that MIN_WORDS and MIN_SHARE accept.
MASKS = tuple("1" + "0" * a + "1" + "0" * b + "1" for a in range(4) for b in range(4 - a))
#: A document repeats an item when at least this many, and this share, of the
#: item's words stand at the same distances from each other.
MIN_WORDS, MIN_SHARE = 8, 0.5
#: Most seeds of benchmark items sent to every executor (about 100 MB).
BROADCAST_SEEDS = 2_000_000


def _word_hashes(text: Column) -> Column:
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, masks: Iterable[str], *keep: str) -> DataFrame:
    """One row for each mask at each word of `h` where the mask fits: `seed`, `at`."""
    starts = rows.select(*keep, F.posexplode_outer("h").alias("at", "_first"))

    def seed(mask: str) -> Column:
        whole = F.col("at") + len(mask) <= F.size("h")
        words = [F.get("h", F.col("at") + i) for i, m in enumerate(mask) if m == "1"]
        return F.when(whole, F.xxhash64(F.lit(int(mask, 2)), *words))

    seeds = F.explode(F.array(*[seed(mask) for mask in masks]))
    return starts.select(*keep, "at", seeds.alias("seed")).where("seed is not null")


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
               item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Documents that hold a benchmark item, one row for each pair: `doc_id`,
    `text_hash` (xxhash64 of the document's text), `item_id`, `words` (the
    item's words found in place) and `share` (of all its words).

    Words are runs of letters and digits, without case.  Spaced seeds of both
    sides are joined; around each hit the whole item is laid over the document
    and equal words are counted, so the join decides nothing alone.  An item
    shorter than MIN_WORDS words is found where all its words stand in a row.

    Null and empty texts, on either side, match nothing.  Repeated items and documents give repeated ids once.
    Only the named columns are read.  The benchmark's seeds are broadcast while
    they are few; beyond BROADCAST_SEEDS both sides are shuffled by seed.
    """
    items = (benchmark.select(F.col(item_id).alias("item_id"), _word_hashes(F.col(item_text)).alias("h"))
             .where(F.size("h") > 0).distinct())
    short = items.where(F.size("h") < MIN_WORDS).select(F.size("h")).distinct().collect()
    whole = {n: "1" * n for n, in short}
    seeds = _seeds(items.where(F.size("h") >= MIN_WORDS), MASKS, "item_id", "h")
    for n, mask in whole.items():
        seeds = seeds.unionByName(_seeds(items.where(F.size("h") == n), [mask], "item_id", "h"))
    seeds = seeds.select("seed", "item_id", F.col("h").alias("item"), F.col("at").alias("item_at"))
    few = seeds.count() <= BROADCAST_SEEDS
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       _word_hashes(F.col(text)).alias("h"))
    hits = _seeds(rows, dict.fromkeys([*MASKS, *whole.values()]), "doc_id", "text_hash", "h").join(
        F.broadcast(seeds) if few else seeds, "seed")
    laid = hits.select("doc_id", "text_hash", "item_id", "h", (F.col("at") - F.col("item_at")).alias("start"),
                       F.size("item").alias("of"), F.posexplode("item").alias("i", "word"))
    # A place is hit once for every seed that fits; `n` hits count each word n times.
    same = F.when(F.get("h", F.col("start") + F.col("i")) == F.col("word"), 1).otherwise(0)
    places = laid.groupBy("doc_id", "text_hash", "item_id", "start", "of").agg(
        F.sum(same).alias("equal"), F.count("*").alias("n"))
    return (places.withColumn("share", F.col("equal") / F.col("n"))
            .withColumn("words", F.round(F.col("share") * F.col("of")).cast("int"))
            .where(((F.col("words") >= MIN_WORDS) & (F.col("share") >= MIN_SHARE)) | (F.col("equal") == F.col("n")))
            .groupBy("doc_id", "text_hash", "item_id").agg(F.max("words").alias("words"), F.max("share").alias("share")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the items it repeats."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).drop("text_hash")
