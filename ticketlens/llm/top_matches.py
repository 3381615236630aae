"""Exact top-k inner products, pruned by segment means and deviations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlens.llm.tables import table
from ticketlens.storage import fresh_path

#: Queries sent to the tasks at once (64 dimensions: 32 MB); more queries make more passes.
QUERY_BLOCK = 1 << 16
#: Segments a vector is cut into, coarse to fine.
LEVELS = (1, 4, 16)
_TILE = 2048
_NONE = -np.inf


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows, shorter ones filled with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = max(width, int(lengths.max(initial=0)))
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled mean and deviation of each segment.  The inner product of two
    vectors' summaries is at least that of the vectors (Cauchy-Schwarz on what
    the means leave), so it bounds their distance from below."""
    parts = []
    for part in np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1):
        mean = part.mean(axis=1, keepdims=True) if part.shape[1] else np.zeros((len(part), 1))
        parts += [mean * np.sqrt(part.shape[1]), np.linalg.norm(part - mean, axis=1, keepdims=True)]
    return np.hstack(parts)


def _best(query: np.ndarray, score: np.ndarray, found: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best: higher score first, then smaller id."""
    order = np.lexsort((found, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


class _Search:
    """Keeps the k best candidates of each query while vectors stream past."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.whole, self.k = ids, vectors, k
        self.floats = vectors.astype(np.float64)
        self.summaries = [_summaries(self.floats, s) for s in LEVELS]
        self.query = np.zeros(0, np.int64)
        self.found = np.zeros(0, np.int64)
        self.score = np.zeros(0, np.float64)
        self.least = np.full(len(ids), _NONE)
        self.large = float(np.abs(self.floats).max(initial=0))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        floats = vectors.astype(np.float64)
        exact = self.large * float(np.abs(floats).max(initial=0)) * max(1, vectors.shape[1]) < 2.0**52
        summaries = [_summaries(floats, s) for s in LEVELS] if exact else []
        for a in range(0, len(self.ids), _TILE):
            tile = slice(a, a + _TILE)
            alive = self.ids[tile, None] != ids[None, :]
            for ours, theirs in zip(self.summaries, summaries):
                bound = ours[tile] @ theirs.T
                alive &= bound + 1e-9 * np.abs(bound) + 1e-3 >= self.least[tile, None]
            rows, cols = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
            if not len(rows):
                continue
            if exact:
                scores = self.floats[tile][rows] @ floats[cols].T
            else:  # products beyond 53 bits: whole Python integers, held to the range of a long
                scores = self.whole[tile][rows].astype(object) @ vectors[cols].astype(object).T
                scores = np.clip(scores, -(2**63), 2**63 - 1)
            ok = alive[np.ix_(rows, cols)] & (scores >= self.least[tile][rows][:, None])
            if len(cols) > self.k:
                shown = np.where(ok, scores, _NONE)
                ok &= shown >= np.partition(shown, -self.k, axis=1)[:, [-self.k]]
            q, c = np.nonzero(ok)
            self._keep(rows[q] + a, ids[cols[c]], scores[q, c])

    def _keep(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        query = np.concatenate([self.query, query])
        found = np.concatenate([self.found, found])
        score = np.concatenate([self.score, score])
        best = _best(query, score, found, self.k)
        self.query, self.found, self.score = query[best], found[best], score[best]
        last = np.flatnonzero(np.diff(self.query, append=-1))
        full = last[np.bincount(self.query, minlength=len(self.ids))[self.query[last]] == self.k]
        self.least[self.query[full]] = self.score[full].astype(np.float64)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k candidates of highest inner product for every query, exactly.

    Both tables hold `vec_id` and `v`, an array of integers.  Returns
    query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.
    Rows with the query's own vec_id are no candidates; repeated candidate
    rows count each, repeated query rows once.  Shorter vectors count as
    filled up with zeros.  No queries, or no vectors, give an empty result.

    Queries travel to the vectors in blocks of at most about `query_block`
    rows; a task holds one block and one batch of vectors, never a group.  A
    block's matches are stored and the block is released before the next one,
    so neither memory nor the plan grows with the number of queries.
    """
    spark = vectors.sparkSession
    queries = queries.select("vec_id", "v").where("vec_id is not null and v is not null").distinct()
    vectors = vectors.select("vec_id", "v").where("vec_id is not null and v is not null")
    passes = -(-queries.count() // query_block)
    found = StructType.fromDDL("query long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    path = fresh_path(spark, "top-matches")
    empty.write.parquet(path)
    for n in range(passes):
        block = queries.where(F.pmod(F.xxhash64("vec_id", "v"), F.lit(passes)) == n).toArrow()
        if not block.num_rows:
            continue
        sent = spark.sparkContext.broadcast((block["vec_id"].to_numpy(), _matrix(block["v"], 0)))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, own = sent.value
            state = None
            for batch in batches:
                theirs = _matrix(batch["v"], own.shape[1])
                if state is None or theirs.shape[1] > state.whole.shape[1]:
                    old, state = state, _Search(ids, np.pad(own, ((0, 0), (0, theirs.shape[1] - own.shape[1]))), k)
                    if old is not None:
                        state._keep(old.query, old.found, old.score)
                theirs = np.pad(theirs, ((0, 0), (0, state.whole.shape[1] - theirs.shape[1])))
                names = batch["vec_id"].to_numpy()
                for a in range(0, len(names), _TILE):
                    state.add(names[a:a + _TILE], theirs[a:a + _TILE])
            if state is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(state.query), pa.array(ids[state.query]), pa.array(state.found),
                     pa.array([int(s) for s in state.score], pa.int64())], ["query", "query_id", "vec_id", "score"])

        best = vectors.mapInArrow(search, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best.select(empty.columns).write.mode("append").parquet(path)
        sent.destroy()
    return spark.read.schema(empty.schema).parquet(path)


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): each component x as floor(scale * x).  Vectors that are
    null, or hold a null or a number that is not finite, are left out."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.where(F.col("embedding").isNotNull() & ~odd)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = whole_vectors(table(spark, data_dir, "embeddings"))
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5)
