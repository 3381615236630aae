"""Spatial demand clusters: k-means on standardized coordinates.

All starts go through the points together, so an iteration is one pass over
them however many starts there are.  Each start first settles on the points'
counts in a grid, which leaves few passes over the points themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.storage import cut_lineage

#: Cells of the grid along each axis.
GRID = 128
#: Draws that each start settles on the grid, to go on with the best.
DRAWS = 8


def cluster_sums(x: np.ndarray, weight: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Weight, sums of both coordinates and of squared distances of the points
    nearest to each centre.  `centres` and the result: (starts, k, columns)."""
    starts, k, _ = centres.shape
    far = ((x[:, :1] - centres[..., 0].reshape(-1)) ** 2 + (x[:, 1:] - centres[..., 1].reshape(-1)) ** 2).reshape(-1, k)
    nearest = far.argmin(axis=1)
    place = nearest + np.tile(np.arange(starts) * k, len(x))
    each = [np.repeat(v, starts) for v in (weight, weight * x[:, 0], weight * x[:, 1])]
    each.append(each[0] * far[np.arange(len(far)), nearest])
    return np.stack([np.bincount(place, v, starts * k) for v in each], axis=1).reshape(starts, k, 4)


def settle(centres: np.ndarray, sums, max_iter: int, tol: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Move each start's centres to the means of their points until they stay.

    `sums` maps centres to their `cluster_sums`.  Returns the centres and each
    start's sum of squared distances.
    """
    centres, cost, going = centres.copy(), np.zeros(len(centres)), np.arange(len(centres))
    for _ in range(max_iter):
        found = sums(centres[going])
        cost[going] = found[..., 3].sum(axis=1)
        moved = np.where(found[..., :1] > 0, found[..., 1:3] / np.maximum(found[..., :1], 1e-300), centres[going])
        change = np.abs(moved - centres[going]).max(axis=(1, 2))
        centres[going] = moved
        going = going[change > tol]
        if len(going) == 0:
            break
    return centres, cost


def spread_out(x: np.ndarray, weight: np.ndarray, k: int, rng) -> np.ndarray:
    """k of the points, each drawn by its squared distance to those before it (k-means++)."""
    chosen, far = [rng.choice(len(x), p=weight / weight.sum())], np.full(len(x), np.inf)
    while len(chosen) < k:
        far = np.minimum(far, ((x - x[chosen[-1]]) ** 2).sum(axis=1))
        share = weight * far
        chosen.append(rng.choice(len(x), p=share / share.sum()) if share.sum() > 0 else chosen[0])
    return x[chosen]


def best_centres(points: DataFrame, k: int, restarts: int, seed: int, max_iter: int) -> np.ndarray:
    """The centres of the best of `restarts` seeded starts, from points (zlat, zlon)."""
    points = points.select("zlat", "zlon")
    edge = points.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in points.columns for f in (F.min, F.max)]).first()
    cell = [F.floor((F.col(c) - edge[f"min_{c}"]) * (GRID / max(edge[f"max_{c}"] - edge[f"min_{c}"], 1e-9))).alias(f"at_{c}") for c in points.columns]
    cells = np.array(points.groupBy(*cell).agg(F.avg("zlat"), F.avg("zlon"), F.count("*")).orderBy("at_zlat", "at_zlon").collect(), dtype=float)[:, 2:]
    x, weight = np.ascontiguousarray(cells[:, :2]), cells[:, 2]

    def start(rng) -> np.ndarray:
        drawn, cost = settle(np.stack([spread_out(x, weight, k, rng) for _ in range(DRAWS)]), lambda c: cluster_sums(x, weight, c), max_iter)
        return drawn[cost.argmin()]

    starts = np.stack([start(np.random.default_rng(seed + i)) for i in range(restarts)])

    def over_all_points(centres: np.ndarray) -> np.ndarray:
        def add_up(batches):
            total = np.zeros((*centres.shape[:2], 4))
            for batch in batches:
                p = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
                total += cluster_sums(p, np.ones(len(p)), centres)
            yield pa.RecordBatch.from_arrays([pa.array([total.reshape(-1).tolist()])], ["sums"])

        return sum(np.array(r["sums"]).reshape(*centres.shape[:2], 4) for r in points.mapInArrow(add_up, "sums array<double>").collect())

    centres, cost = settle(starts, over_all_points, max_iter)
    return centres[cost.argmin()]


def spatial_clusters(points: DataFrame, k: int = 8, restarts: int = 10, seed: int = 42,
                     max_iter: int = 100, out_root: str | None = None):
    """Best of `restarts` seeded k-means fits by within-cluster sum of squares.

    Returns (summary per cluster, assignments).  Coordinates are standardized
    with the population mean and std of each axis; centroids are reported in
    degrees as the mean of the cluster's points.
    """
    stats = points.agg(
        F.avg("latitude").alias("mlat"), F.stddev_pop("latitude").alias("slat"),
        F.avg("longitude").alias("mlon"), F.stddev_pop("longitude").alias("slon"),
    )
    z = points.crossJoin(F.broadcast(stats)).select(
        "ticket_id", "latitude", "longitude",
        ((F.col("latitude") - F.col("mlat")) / F.when(F.col("slat") > 0, F.col("slat"))
         .otherwise(F.lit(1.0))).alias("zlat"),
        ((F.col("longitude") - F.col("mlon")) / F.when(F.col("slon") > 0, F.col("slon"))
         .otherwise(F.lit(1.0))).alias("zlon"),
    )
    z = VectorAssembler(inputCols=["zlat", "zlon"], outputCol="features").transform(z)
    z = cut_lineage(z)
    centres = best_centres(z, k, restarts, seed, max_iter)
    # A model that can be saved and applied: MLlib's, started from the k centres and fitted to them.
    found = VectorAssembler(inputCols=["zlat", "zlon"], outputCol="features").transform(
        points.sparkSession.createDataFrame(centres.tolist(), "zlat double, zlon double"))
    model = KMeans(k=k, seed=seed, initMode="random", maxIter=1, featuresCol="features").fit(found)
    assigned = model.transform(z).select(
        "ticket_id", "latitude", "longitude", "zlat", "zlon",
        F.col("prediction").cast("int").alias("cluster"))
    summary = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("latitude").alias("centroid_lat"), F.avg("longitude").alias("centroid_lon"),
        F.avg("zlat").alias("_czlat"), F.avg("zlon").alias("_czlon"),
    )
    wss = assigned.join(F.broadcast(summary.select("cluster", "_czlat", "_czlon")), "cluster")
    wss = wss.groupBy("cluster").agg(
        F.sum((F.col("zlat") - F.col("_czlat")) ** 2 + (F.col("zlon") - F.col("_czlon")) ** 2)
        .alias("wss"))
    summary = summary.join(wss, "cluster").select("cluster", "n_points", "centroid_lat",
                                                  "centroid_lon", "wss")
    if out_root:
        assigned.select("ticket_id", "cluster").write.mode("overwrite").parquet(
            f"{out_root}/assignments")
        model.write().overwrite().save(f"{out_root}/model")
        stats.write.mode("overwrite").parquet(f"{out_root}/scaling")
    return summary, assigned
