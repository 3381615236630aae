"""What each filter of a cleaning chain removes, whatever the order of the chain.

A chain's step removes the documents that fail its filter and passed all the
earlier ones.  How many those are follows from coalitions: R(S), the documents
that fail at least one filter of the set S.  All 2^k values of R are tabulated
once, after one pass over the documents; every order of the chain, and each
filter's fair share of the removals, is arithmetic on that small table.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.tables import table

#: What an audit counts for every set of failed filters.
TALLIES = ["n", "good", "toxic"]
RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that a text fails on its own, by letter.

    A: fewer than 200 words; B: under half of the words are distinct; C: more
    than 3 % of the characters are capitals A-Z; D: holds one of #$%&*|.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> tuple[str, DataFrame]:
    """The filters' letters, and (part, fails, n, good, toxic) for every set of
    failed filters; bit i of `fails` stands for letter i.

    The last filter, E, fails a document whose text a smaller doc_id has too,
    anywhere in the table.  Copies are told apart by counts alone: all copies
    of a text fail E but for the one of smallest id, so a text with millions
    of copies is a few aggregated rows and no document is joined to another.
    """
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(text)
    fails = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())), F.lit(0))
    known = (labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                          F.max(F.col("toxic") == 1).alias("toxic")))
    marked = (docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                          F.unhex(F.sha2(text, 256)).alias("same"), fails.alias("fails"))
              .join(known, "doc_id", "left")
              .withColumns({label: F.coalesce(label, F.lit(False)).cast("long") for label in ("good", "toxic")}))

    alike = ["same", "part", "fails", "good", "toxic"]
    ids = marked.groupBy("doc_id", *alike).agg(F.count("*").alias("n"))
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")
    kinds = ids.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct(first.alias("id"), "n")).alias("first"))
    original = F.col("first.id") == F.min("first.id").over(Window.partitionBy("same"))
    kinds = kinds.withColumn("originals", F.when(original, F.col("first.n")).otherwise(0))
    last = 1 << len(failures)
    split = F.explode(F.array(F.struct("fails", F.col("originals").alias("n")),
                              F.struct((F.col("fails") + last).alias("fails"), (F.col("n") - F.col("originals")).alias("n"))))
    counts = (kinds.select("part", "good", "toxic", split.alias("s")).groupBy("part", "s.fails")
              .agg(F.sum("s.n").alias("n"), *[F.sum(F.col("s.n") * F.col(c)).alias(c) for c in ("good", "toxic")]))
    return "".join(failures) + "E", counts


def shapley_shares(removed: list[int]) -> list[Fraction]:
    """Each filter's Shapley value, from the removals of all its coalitions.

    `removed[S]` belongs to the set of filters whose bits S holds.  The values
    are the additive model that fits the coalitions best under the Shapley
    kernel's weights and adds up to the removals of all filters together:
    normal equations with one Lagrange multiplier, solved in rationals.
    """
    k = (len(removed) - 1).bit_length()
    rows = [[Fraction(0)] * (k + 2) for _ in range(k + 1)]
    for s in range(1, len(removed) - 1):
        size = s.bit_count()
        weight = Fraction(k - 1, comb(k, size) * size * (k - size))
        inside = [i for i in range(k) if s >> i & 1]
        for i in inside:
            rows[i][k + 1] += weight * removed[s]
            for j in inside:
                rows[i][j] += weight
    for i in range(k):
        rows[i][k] = rows[k][i] = Fraction(1)
    rows[k][k + 1] = Fraction(removed[-1])
    for i in range(k + 1):
        pivot = next(r for r in range(i, k + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(k + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[k + 1] for row in rows[:k]]


def all_orders(counts: pd.DataFrame, letters: str) -> pd.DataFrame:
    """The steps of every order of the filters, for one part's failure counts."""
    k = len(letters)
    sets = np.arange(1 << k)
    hit = (sets[:, None] & counts["fails"].to_numpy()) != 0
    removed, good, toxic = ([int(x) for x in hit @ counts[c].to_numpy(np.int64)] for c in TALLIES)
    total, every = int(counts["n"].sum()), len(sets) - 1
    shares = [int(share * factorial(k)) for share in shapley_shares(removed)]
    steps = []
    for order in permutations(range(k)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            steps.append((counts["part"].iloc[0], "".join(letters[j] for j in order), step, total - removed[after], here,
                          removed[1 << i] - here, removed[every] - removed[every & ~(1 << i)],
                          good[after] - good[before], toxic[after] - toxic[before], shares[i]))
            before = after
    return pd.DataFrame(steps, columns=[c.split()[0] for c in RESULT.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Counts for each step of all 120 orders of five filters, per value of `part`.

    `removed`: documents the step takes out; `kept`: those left after it;
    `redundant`: documents that fail its filter but went earlier;
    `unique_fails`: documents that fail this filter only; `good_lost` and
    `toxic_lost`: removed documents labelled quality 1 and toxic 1; `shapley`:
    what the filter removes in all 120 orders together.

    A null text is an empty one, a null part an empty string.  A null doc_id
    comes after all others, has no label, and is no copy of another null id.
    Rows that repeat a document count each, and are no copies of each other; a
    document labelled twice has a label if any of its rows gives it.  An empty
    table has no parts, so it gives no rows.  Other columns are not read.
    """
    letters, counts = failure_counts(docs, labels, part)
    return counts.groupBy("part").applyInPandas(lambda rows: all_orders(rows, letters), RESULT)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five text filters overlap, in every order and for every language."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
