"""Tree SHAP against brute-force Shapley values on small trees built here."""

from __future__ import annotations

import itertools
import math

import numpy as np

from pyspark.sql import functions as F

from ticketlens.operators import models
from ticketlens.operators.explain import (
    TABLE_FEATURES,
    Tree,
    by_feature,
    ensemble_shap,
    leaf_rules,
    read_ensemble,
    shap_arrays,
    shap_values,
    tree_shap,
)


def _random_tree(rng, depth, n_features):
    left, right, feat, thr, val, cov = [], [], [], [], [], []

    def node(d, cover):
        i = len(left)
        left.append(-1), right.append(-1), feat.append(-1), thr.append(0.0)
        val.append(float(rng.normal())), cov.append(float(cover))
        if d < depth and cover >= 2:
            feat[i] = int(rng.integers(0, n_features))
            thr[i] = float(rng.normal())
            c = int(rng.integers(1, cover))
            left[i] = node(d + 1, c)
            right[i] = node(d + 1, cover - c)
        return i

    node(0, 200)
    return Tree(left, right, feat, thr, val, cov)


def _cond(tree, x, s, j=0):
    if tree.left[j] < 0:
        return tree.value[j]
    f = tree.feature[j]
    if f in s:
        nxt = tree.left[j] if x[f] <= tree.threshold[j] else tree.right[j]
        return _cond(tree, x, s, nxt)
    lc, rc = tree.left[j], tree.right[j]
    return (tree.cover[lc] * _cond(tree, x, s, lc) + tree.cover[rc] * _cond(tree, x, s, rc)) \
        / tree.cover[j]


def _brute(tree, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [k for k in range(m) if k != i]
        for r in range(m):
            for s in itertools.combinations(others, r):
                w = math.factorial(len(s)) * math.factorial(m - len(s) - 1) / math.factorial(m)
                phi[i] += w * (_cond(tree, x, set(s) | {i}) - _cond(tree, x, set(s)))
    return phi


def test_tree_shap_equals_brute_force_and_adds_up():
    rng = np.random.default_rng(7)
    for _ in range(10):
        tree = _random_tree(rng, 4, 4)
        x = rng.normal(size=(6, 4))
        fast = tree_shap(tree, x, 4)
        for r in range(x.shape[0]):
            assert np.allclose(fast[r], _brute(tree, x[r], 4), atol=1e-9)
        assert np.allclose(tree.expected_value() + fast.sum(axis=1), tree.predict(x), atol=1e-9)


def test_deep_paths_equal_brute_force():
    rng = np.random.default_rng(5)
    tree = _random_tree(rng, 12, 9)
    assert max(len(zeros) for *_, zeros, _ in leaf_rules(tree)) > TABLE_FEATURES
    x = rng.normal(size=(3, 9))
    for row, got in zip(x, tree_shap(tree, x, 9)):
        assert np.allclose(got, _brute(tree, row, 9), atol=1e-9)


def test_saved_models_add_up_to_their_margin(spark, tmp_path):
    rng = np.random.default_rng(6)  # made-up training rows
    names = [f"f{i}" for i in range(10)]
    x = rng.normal(size=(400, 10))
    y = (x[:, 0] * x[:, 1] + x[:, 2:].sum(axis=1) * 0.5 + rng.normal(size=400) > 0).astype(int)
    rows = spark.createDataFrame([(str(i), *map(float, r), int(t)) for i, (r, t) in enumerate(zip(x, y))],
                                 "ticket_id string, " + ", ".join(f"{n} double" for n in names) + ", resolved int")
    fits = {"forest": (models.forest_classifier(rows, names, trees=5), 1.0),
            "boosted": (models.boosted_classifier(rows, names, trees=3, maxDepth=9), 2.0)}
    for name, (model, scale) in fits.items():
        model.write().save(f"{tmp_path}/{name}")
        trees, weights = read_ensemble(spark, f"{tmp_path}/{name}")
        found = shap_values(rows, trees, weights, names, scale=scale).groupBy("ticket_id").agg(
            (F.first("base_value") + F.sum("shap_value")).alias("margin"))
        both = models.predict_proba(model, rows, names).join(found, "ticket_id").toPandas()
        margin = both["margin"] if name == "forest" else 1 / (1 + np.exp(-both["margin"]))
        assert len(both) == 400 and np.abs(margin - both["y_proba"]).max() < 1e-6


def test_unused_feature_gets_zero_and_ensemble_is_weighted():
    rng = np.random.default_rng(3)
    trees = [_random_tree(rng, 3, 3) for _ in range(3)]
    x = rng.normal(size=(5, 4))
    phi, base = ensemble_shap(trees, [1.0, 0.5, 0.25], x, 4, scale=2.0)
    assert np.allclose(phi[:, 3], 0.0)
    margin = 2.0 * sum(w * t.predict(x) for t, w in zip(trees, [1.0, 0.5, 0.25]))
    assert np.allclose(base + phi.sum(axis=1), margin, atol=1e-9)


def test_attributions_are_stored_with_one_row_per_ticket(spark):
    rng = np.random.default_rng(9)
    trees, names = [_random_tree(rng, 3, 3) for _ in range(2)], ["a", "b", "c"]
    x = rng.normal(size=(5, 3))
    rows = spark.createDataFrame([(str(i), *map(float, r)) for i, r in enumerate(x)], "ticket_id string, a double, b double, c double")
    stored = shap_arrays(rows, trees, [1.0, 0.5], names, scale=1.0)
    assert stored.count() == 5
    phi, base = ensemble_shap(trees, [1.0, 0.5], x, 3)
    for r in by_feature(stored, names).collect():
        i, k = int(r["ticket_id"]), names.index(r["feature"])
        assert r["feature_value"] == x[i, k] and np.isclose(r["shap_value"], phi[i, k]) and np.isclose(r["base_value"], base)


def test_a_table_in_many_pieces_is_explained_without_a_shuffle(spark):
    tree = Tree([1, -1, -1], [2, -1, -1], [0, -1, -1], [0.5, 0.0, 0.0], [0.0, -1.0, 1.0], [4, 2, 2])
    cores = spark.sparkContext.defaultParallelism
    for pieces, shuffled in ((cores, False), (1, True)):
        rows = spark.range(0, 100, 1, pieces).select(F.col("id").cast("string").alias("ticket_id"), (F.col("id") % 2).alias("a"))
        got = shap_arrays(rows, [tree], [1.0], ["a"], scale=1.0)
        assert ("Exchange" in got._jdf.queryExecution().executedPlan().toString()) == shuffled
        assert {(r["feature_value"][0], r["shap_value"][0]) for r in got.collect()} == {(0.0, -1.0), (1.0, 1.0)}
