"""The random forest on rows built here from seeded random numbers (made up)."""

from __future__ import annotations

import numpy as np

from ticketlens.operators import models


def _noise(spark, n: int):
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(n, 3)), rng.integers(0, 2, n)
    return spark.createDataFrame([(f"t{i}", *map(float, r), 1.0, int(t)) for i, (r, t) in enumerate(zip(x, y))],
                                 "ticket_id string, a double, b double, c double, same double, resolved int")


def test_each_tree_is_bounded_and_draws_from_all_rows(spark):
    rows, names = _noise(spark, 2000), ["a", "b", "c", "same"]
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("forest", "fit")
    model = models.forest_classifier(rows, names, trees=6, tree_rows=200)
    spark.sparkContext.setJobGroup("other", "other")
    # Growing deeper takes no further jobs over the rows.
    assert len(jobs.getJobIdsForGroup("forest")) < 15
    trees = model.trees.collect()
    assert len(trees) == 6 and all(120 < t["cover"][0] < 280 for t in trees)
    assert len({t["cover"][0] for t in trees}) > 1
