"""Near-duplicate documents by MinHash bands and exact confirmation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.components import connected_components
from ticketlens.llm.hot_keys import attach
from ticketlens.llm.shingles import shingle_set, sketch
from ticketlens.llm.tables import saved, table

#: Smallest linked similarity, in hundredths.
MIN_SIMILARITY = 85


def _members(sketches: DataFrame) -> DataFrame:
    """(bucket, key, n) of every bucket that different sets share."""
    rows = sketches.where("n > 0").select("key", "n", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a <> b")
    return saved(rows.join(shared.select("bucket"), "bucket").distinct(), "bucket-members")


def _stars(members: DataFrame, min_similarity: int) -> DataFrame:
    """Two stars for every bucket: one around the member that shares most
    buckets with others (the original among its edited copies), one around a
    member drawn anew for each bucket.  They link most groups with few pairs."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    reach = members.join(sizes, "bucket").groupBy("key").agg(F.sum("size").alias("reach"))
    hubs = members.join(reach, "key").groupBy("bucket").agg(
        F.max(F.struct("reach", "key", "n")).alias("widest"),
        F.min(F.struct(F.xxhash64("bucket", "key").alias("draw"), "key", "n")).alias("drawn"))
    hub = F.explode(F.array(F.struct("widest.key", "widest.n"), F.struct("drawn.key", "drawn.n")))
    alike = F.least("n", "hub.n") * 100 >= F.greatest("n", "hub.n") * min_similarity
    return (members.join(hubs.select("bucket", hub.alias("hub")), "bucket").where((F.col("key") != F.col("hub.key")) & alike)
            .select(F.least("key", "hub.key").alias("u"), F.greatest("key", "hub.key").alias("v")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, min_similarity: int) -> DataFrame:
    """The pairs whose whole sets are alike."""
    return (pairs.join(sets.select(F.col("key").alias("u"), F.col("shingles").alias("x")), "u")
            .join(sets.select(F.col("key").alias("v"), F.col("shingles").alias("y")), "v")
            .withColumn("both", F.size(F.array_intersect("x", "y")))
            .where(F.col("both") * 100 >= (F.size("x") + F.size("y") - F.col("both")) * min_similarity)
            .select("u", "v"))


def _rare_pairs(sets: DataFrame, min_similarity: int) -> DataFrame:
    """Pairs (u, v) of sets with different roots that can be alike, none missing.

    Each set's shingles are ordered from rare to common.  Two sets of n and m
    shingles that share at least k of them share one of the first n - k + 1 of
    one and m - k + 1 of the other.  So texts that agree in a form and differ
    in what was filled in do not meet, however many there are.
    """
    postings = saved(sets.select("key", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")),
                     "postings")
    common = postings.groupBy("shingle").agg(F.count("*").alias("holders"))
    place = F.row_number().over(Window.partitionBy("key").orderBy("holders", "shingle"))
    first = saved(postings.join(common, "shingle").withColumn("place", place)
                  .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * min_similarity / 100) + 1)
                  .where("holders > 1").select("shingle", "key", "root", "n", "place"), "first-shingles")
    # Of two sets with different roots, one is outside the largest group that has the shingle.
    home = (first.groupBy("shingle", "root").agg(F.count("*").alias("size")).groupBy("shingle")
            .agg(F.max_by("root", F.struct("size", "root")).alias("home"), F.count("*").alias("roots")).where("roots > 1"))
    x = first.join(home, "shingle").where("root <> home").alias("x")
    shared = F.ceil((F.col("x.n") + F.col("y.n")) * min_similarity / (100 + min_similarity))
    near = (F.col("x.place") <= F.col("x.n") - shared + 1) & (F.col("y.place") <= F.col("y.n") - shared + 1)
    return (x.join(first.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root")) & near)
            .select(F.least("x.key", "y.key").alias("u"), F.greatest("x.key", "y.key").alias("v")).distinct())


def _linked_groups(members: DataFrame, sets: DataFrame, min_similarity: int) -> DataFrame:
    """(node, root) of all sets that links connect, as if every pair that
    shares a bucket had been compared.

    The stars come first and join most groups.  The sets of a bucket that they
    leave in several groups are then compared wherever their rare shingles
    allow a link.
    """
    groups = connected_components(_confirmed(saved(_stars(members, min_similarity), "candidate-pairs"), sets, min_similarity))
    placed = (members.join(groups.withColumnRenamed("node", "key"), "key", "left")
              .select("bucket", "key", F.coalesce("root", "key").alias("root")))
    split = (placed.groupBy("bucket").agg(F.count("*").alias("size"), F.min("root").alias("a"), F.max("root").alias("b"))
             # The stars hold every pair of a bucket of two.
             .where("size > 2 and a <> b"))
    open_sets = sets.join(placed.join(split.select("bucket"), "bucket").select("key", "root").distinct(), "key")
    pairs = saved(_rare_pairs(open_sets, min_similarity), "candidate-pairs")
    links = saved(_confirmed(pairs, sets, min_similarity), "new-links")
    if links.isEmpty():
        return groups
    return connected_components(groups.select(F.col("node").alias("u"), F.col("root").alias("v")).unionByName(links))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    min_similarity: int = MIN_SIMILARITY) -> DataFrame:
    """Group documents whose sets of five-word shingles are alike.

    One row per input row: `doc_id`, `text_hash` (xxhash64 of the text),
    `n_shingles`, `component_id` (smallest doc_id of the group) and `leader`
    (true for the one document that stands for its group).

    Documents are linked when 100 x shared >= `min_similarity` x all shingles,
    counted on the full sets; groups are what links connect.  Texts with equal
    sets are joined into one node first, so thousands of copies cost one.
    A text that is null or has no word is linked with nothing.  Rows that
    repeat a document share its result.  A null id comes after all others; a
    group of such rows has a null component_id.  Only the two named columns
    are read; an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketches = saved(rows.select("doc_id", "text_hash", sketch("text").alias("s"))
                     .select("doc_id", "text_hash", "s.*"), "sketches")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")

    members = _members(sketches)
    wanted = members.select("key").distinct()
    chosen = sketches.join(wanted, "key").groupBy("key").agg(F.min(order).alias("c")).select("c.*", "key")
    same = (rows["doc_id"].eqNullSafe(chosen["doc_id"])) & (rows["text_hash"] == chosen["text_hash"])
    texts = rows.join(chosen, same).select("key", "text")
    sets = saved(texts.select("key", shingle_set("text").alias("shingles")), "shingle-sets")
    groups = _linked_groups(members, sets, min_similarity)
    placed = saved(sketches.where("n > 0").join(groups, sketches["key"] == groups["node"], "left")
                   .select("doc_id", "text_hash", F.col("n").alias("n_shingles"), F.coalesce("root", "key").alias("root")),
                   "placed-documents")
    first = saved(placed.groupBy("root").agg(F.min(order).alias("first"), F.count("*").alias("members")), "leaders")
    grouped = attach(placed, first, "root", "members").select(
        "doc_id", "text_hash", "n_shingles", F.col("first.doc_id").alias("component_id"), (order == F.col("first")).alias("leader"))
    alone = sketches.where("n = 0").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"),
        F.col("doc_id").alias("component_id"), F.lit(True).alias("leader"))
    return grouped.unionByName(alone)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies and whether it is kept."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), "leader").alias("kept"))
