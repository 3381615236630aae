"""Turn raw documents into a training corpus, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
`run` writes every result to the shared folder and starts the next stage from
there.  All stages but the last return the columns of `documents`; the last
adds the reading order.  Null or empty texts are never near copies or leaks;
whether they stay is the quality stage's decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.decontamination import MIN_WORDS, find_leaks
from ticketlens.llm.line_quality import MIN_SCORE, fitted_quality, score_quality
from ticketlens.llm.near_duplicates import near_duplicates
from ticketlens.llm.pseudonyms import pseudonymize, secret_key
from ticketlens.llm.source_mix import in_mix_order, mix_sources
from ticketlens.llm.tables import saved, table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the line field scores below MIN_SCORE."""
    scored = score_quality(docs, fitted_quality(spark, data_dir))
    return scored.where(F.col("quality_score") >= MIN_SCORE).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (similarity 0.8 or more)."""
    gone = near_duplicates(docs, min_similarity=80).where(~F.col("leader")).select(
        F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_hash"])
    return docs.join(gone, same, "left_anti").dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item, MIN_WORDS words of it at least.

    A shorter item, such as a one-word answer, stands in many clean documents
    by chance, so it is no reason to drop one."""
    leaks = find_leaks(docs, table(spark, data_dir, "benchmark")).where(F.col("words") >= MIN_WORDS).select("text_hash").distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["text_hash"], "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    changed = pseudonymize(docs, secret_key(spark))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the corpus so that sources are mixed to their target weights."""
    return in_mix_order(mix_sources(docs))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("personal data", hide_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finished corpus for the documents in `data_dir`."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
