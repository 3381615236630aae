"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.hashing import uniform_hash


def held_out(doc_id: Column | str, folds: int, fold: int) -> Column:
    """True for documents of the fold kept for judging; null ids are never in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % folds == fold,
                      F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, bound: int, folds: int = 5, fold: int = 0,
                    seed: int = 11) -> DataFrame:
    """(text, label, draw) of about `bound` labelled documents outside the held-out fold.

    Rows without an id or a label are passed over; a document labelled twice
    counts with its smaller label.  `draw` is uniform in [0, 1).  The sample
    has a fixed size, so it is sent to the documents, which are not shuffled.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out("doc_id", folds, fold))
             .groupBy("doc_id").agg(F.min(label).alias("label")))
    share = bound / max(1, labels.count())
    few = known.where(uniform_hash(seed, "doc_id") < share)
    return (docs.select("doc_id", "text").join(F.broadcast(few), "doc_id")
            .select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"),
                    uniform_hash(seed + 1, "doc_id").alias("draw")))
