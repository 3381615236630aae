"""The search for boosted-tree settings, on rows built here from seeded random numbers (made up)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array

from ticketlens.operators import models

PLAIN = {"maxDepth": 3, "stepSize": 0.2, "maxIter": 6, "subsamplingRate": 1.0, "featureSubsetStrategy": "1.0",
         "minInstancesPerNode": 5, "minInfoGain": 0.001}


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 12, (900, 4))
    y = (x[:, 0] * x[:, 1] + rng.normal(scale=15, size=900) > 30).astype(int)
    return spark.createDataFrame([(f"t{i}", *map(float, r), int(t), i % 3, i % 10 == 0) for i, (r, t) in enumerate(zip(x, y))],
                                 "ticket_id string, a double, b double, c double, d double, resolved int, fold int, held boolean").cache()


def test_boosted_trees_equal_mllib_and_need_few_jobs(spark, rows):
    names = ["a", "b", "c", "d"]
    setting = {name: value for name, value in PLAIN.items() if name != "maxIter"}
    assembled = models.assemble(rows, names)
    mllib = GBTClassifier(featuresCol="features", labelCol="resolved", maxIter=8, seed=42, lossType="logistic", **setting).fit(assembled)
    want = {r["ticket_id"]: r["p"] for r in mllib.transform(assembled).select("ticket_id", vector_to_array("probability")[1].alias("p")).collect()}
    for pieces in (1, 5):
        spark.sparkContext.setJobGroup(f"fit {pieces}", "fit")
        model = models.boosted_classifier(rows.repartition(pieces), names, trees=8, **setting)
        spark.sparkContext.setJobGroup("other", "other")
        # A job for each level of three, and a few to find the bins and deal the rows.
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit {pieces}")) <= 8 * 3 + 8
        got = {r["ticket_id"]: r["y_proba"] for r in models.predict_proba(model, rows, names).collect()}
        assert got == pytest.approx(want, abs=1e-6)


def test_boosted_trees_with_one_class(spark, rows):
    model = models.boosted_classifier(rows.where("resolved = 1"), ["a", "b"], trees=3)
    assert model.getNumTrees == 3
    assert models.predict_proba(model, rows, ["a", "b"]).where("y_proba <= 0.5").isEmpty()
