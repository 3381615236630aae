"""Whitening of embeddings by the principal components of their distinct vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.hot_keys import attach
from ticketlens.llm.tables import saved, table
from ticketlens.llm.top_matches import whole_vectors

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
#: Components that hold less of the variance than this are rounding noise and are not scaled up.
LEAST_SHARE = 1e-12
_LONG = 2**63
_LARGEST = 2**56


def shifted_vectors(embeddings: DataFrame, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """(vec_id, x): each entry c as floor(scale * c) + offset.

    Vectors that are null, or hold a null or a number that is not finite, are
    left out.  Shorter vectors are filled up with zero entries, and entries
    beyond 2^56 in size count as 2^56.
    """
    vectors = whole_vectors(embeddings, scale)
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    x = F.transform("v", lambda c: F.least(F.greatest(c, F.lit(-_LARGEST)), F.lit(_LARGEST)) + offset)
    return vectors.select("vec_id", F.concat(x, F.array_repeat(F.lit(offset).cast("long"), width - F.size("v"))).alias("x"))


def _rows_of(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def _sums(vectors: DataFrame, column: str, number: str) -> list:
    """Weighted sum of every dimension; one row a dimension reaches the driver."""
    entries = vectors.select("weight", F.posexplode(column))
    found = entries.groupBy("pos").agg(F.sum(F.col("col").cast(number) * F.col("weight")).alias("s")).orderBy("pos")
    return [row["s"] for row in found.collect()]


def _covariance(vectors: DataFrame, column: str, centred: Callable[[np.ndarray], np.ndarray], n: int, width: int) -> np.ndarray:
    """Weighted covariance of vectors that `centred` has moved to their mean.

    Every task multiplies its centred vectors into one matrix; the matrices
    are added up entry by entry, and width x width numbers reach the driver.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = centred(_rows_of(batch[column]))
            total += (rows * batch["weight"].to_numpy()[:, None]).T @ rows
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "s"])

    parts = vectors.select(column, "weight").mapInArrow(products, "i long, j long, s double")
    matrix = np.zeros((width, width))
    for i, j, s in parts.groupBy("i", "j").agg(F.sum("s")).collect():
        matrix[i, j] = matrix[j, i] = s / n
    return matrix


def _from_mean(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums in whole numbers, so that nothing is lost before the squares."""
    largest = max(n * int(np.abs(x).max(initial=0)), *map(abs, sums), 0, 0)
    if largest < _LONG // 2:
        return n * x - np.array(sums, np.int64)
    return n * x.astype(object) - np.array(sums, object)


def _squares(away: np.ndarray) -> list[int | None]:
    """Exact sum of squares of each row; None where it does not fit a long."""
    if away.shape[1] * int(np.abs(away).max(initial=0)) ** 2 < _LONG:
        return (away * away).sum(axis=1).tolist()
    return [s if s < _LONG else None for s in (away.astype(object) ** 2).sum(axis=1)]


def whiten(vectors: DataFrame, components: int = COMPONENTS, weigh_copies: bool = False) -> DataFrame:
    """Vectors on their first principal components, each scaled to variance one.

    Takes (vec_id, x) with x an array of longs, equally long in all rows.
    Returns one row per input row: vec_id; n, the vectors of the fit;
    deviation, the exact sum over dimensions of (n*x - sum)^2 (null beyond a
    long); whitened, the scaled components by falling variance; explained,
    their shares of the variance; identity_error, the largest difference
    between the whitened vectors' covariance and the identity.

    Identical vectors are one vector of the fit, whatever their number; with
    `weigh_copies` each row counts.  They are whitened once.  A component
    without variance (fewer different vectors than components) has null
    values; without any variance, shares and error are null too.  An empty
    table gives an empty result.
    """
    rows = saved(vectors.select("vec_id", "x"), "vectors")
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("long")
    distinct = saved(rows.groupBy("x").agg(F.count("*").alias("copies")).withColumn("weight", weight), "distinct-vectors")
    n = distinct.agg(F.sum("weight")).first()[0] or 0
    sums = [int(s) for s in _sums(distinct, "x", "decimal(19,0)")]

    variance = _covariance(distinct, "x", lambda x: (_from_mean(x, n, sums) / n).astype(float), n, len(sums))
    values, axes = np.linalg.eigh(variance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.where(np.take_along_axis(axes, np.abs(axes).argmax(axis=0)[None], 0) < 0, -1, 1) if len(axes) else axes
    trace = float(np.trace(variance))
    varied = int((values > LEAST_SHARE * trace).sum())
    scaled = axes[:, :varied] / np.sqrt(values[:varied])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _from_mean(_rows_of(batch["x"]), n, sums)
            white = (away / n).astype(float) @ scaled
            ends = pa.array(np.arange(len(white) + 1) * varied, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["x"], batch["copies"], batch["weight"], pa.array(_squares(away), pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], ["x", "copies", "weight", "deviation", "white"])

    white = saved(distinct.mapInArrow(project, "x array<long>, copies long, weight long, deviation long, white array<double>"),
                  "whitened-vectors")
    error = None
    if varied:
        mean = np.array(_sums(white, "white", "double")) / n
        error = float(np.abs(_covariance(white, "white", lambda w: w - mean, n, varied) - np.eye(varied)).max())
    shares = [float(max(0.0, v)) / trace if trace > 0 else None for v in values]
    unvaried = F.array_repeat(F.lit(None).cast("double"), len(values) - varied)
    return attach(rows, white, "x", "copies").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", F.concat("white", unvaried).alias("whitened"),
        F.array(*[F.lit(s).cast("double") for s in shares]).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on up to 16 whitened components, one row each."""
    found = whiten(shifted_vectors(table(spark, data_dir, "embeddings")))
    return (found.select("*", F.posexplode("whitened").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                    F.get("explained", "at").alias("explained"), "identity_error"))
