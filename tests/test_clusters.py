"""k-means on points built here from seeded random numbers (made up)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel

from ticketlens.operators.clusters import spatial_clusters


def test_starts_share_their_passes_and_find_the_groups(spark, tmp_path):
    rng = np.random.default_rng(5)
    middle = np.array([(a, b) for a in (0.0, 4.0) for b in (0.0, 3.0, 9.0)])
    x = np.repeat(middle, 200, axis=0) + rng.normal(scale=0.1, size=(1200, 2))
    points = spark.createDataFrame([(f"t{i}", *map(float, p)) for i, p in enumerate(x)], "ticket_id string, latitude double, longitude double")
    spark.sparkContext.setJobGroup("clusters", "fit")
    summary, assigned = spatial_clusters(points, k=6, restarts=10, out_root=str(tmp_path))
    spark.sparkContext.setJobGroup("other", "other")
    # Ten separate fits take over a hundred jobs.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("clusters")) < 60
    got = summary.orderBy("centroid_lat", "centroid_lon").toPandas()
    means = x.reshape(6, 200, 2).mean(axis=1)
    assert (got["n_points"] == 200).all()
    near = got[["centroid_lat", "centroid_lon"]].to_numpy()
    assert all(np.abs(near - m).sum(axis=1).min() < 1e-9 for m in means)
    inside = ((x.reshape(6, 200, 2) - means[:, None]) / x.std(axis=0)) ** 2
    assert got["wss"].sum() == pytest.approx(inside.sum())
    assert len(KMeansModel.load(f"{tmp_path}/model").clusterCenters()) == 6 and assigned.count() == 1200


def test_fewer_places_than_clusters(spark):
    points = spark.createDataFrame([(f"t{i}", float(i % 3), 1.0) for i in range(9)], "ticket_id string, latitude double, longitude double")
    assert sorted(r["n_points"] for r in spatial_clusters(points, k=5)[0].collect()) == [3, 3, 3]
