"""Tree SHAP attributions for tree ensembles, computed on the executors.

The fitted ensemble is read from its saved form (one row
per node: children, split, prediction, training row count), which is small
and bounded by the model's size, and shipped to every task.  There, each leaf
adds to the features on its path: a row either follows the path at a feature
(o = 1) or not (o = 0), and z is the share of training rows that follow it.
The Shapley weights are integrals of polynomials, so feature k of a leaf gets

    value * (o_k - z_k) * integral over t in [0, 1] of
        the product over the other features j of (t * o_j + (1 - t) * z_j)

which a few Gauss-Legendre points give exactly.  The work per leaf and row
grows with the square of the path's length, at any depth.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators.boosted_trees import BoostedTrees
from ticketlens.operators.forest import Forest
from ticketlens.storage import path_exists


class Tree:
    """Array form of one regression tree (node ids are array positions)."""

    def __init__(self, left, right, feature, threshold, value, cover):
        self.left = np.asarray(left, dtype=np.int64)
        self.right = np.asarray(right, dtype=np.int64)
        self.feature = np.asarray(feature, dtype=np.int64)
        self.threshold = np.asarray(threshold, dtype=float)
        self.value = np.asarray(value, dtype=float)
        self.cover = np.asarray(cover, dtype=float)

    def is_leaf(self, j: int) -> bool:
        return self.left[j] < 0

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float((self.value[leaves] * self.cover[leaves]).sum() / self.cover[0])

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(x.shape[0], dtype=np.int64)
        for _ in range(len(self.left)):
            inner = self.left[node] >= 0
            if not inner.any():
                break
            f = self.feature[node]
            go_left = x[np.arange(x.shape[0]), np.where(inner, f, 0)] <= self.threshold[node]
            nxt = np.where(go_left, self.left[node], self.right[node])
            node = np.where(inner, nxt, node)
        return self.value[node]


def read_ensemble(spark: SparkSession, model_path: str) -> tuple[list[Tree], list[float]]:
    """Trees and tree weights of saved boosted trees, a saved forest or an MLlib tree-ensemble model.

    A leaf's value is its prediction in boosted trees and the share of class 1
    in a classification forest, whose weights then average the trees.
    """
    if path_exists(spark, f"{model_path}/cuts"):
        boosted = "weight" in spark.read.parquet(f"{model_path}/trees").columns
        return _read_boosted(BoostedTrees.load(model_path)) if boosted else _read_forest(Forest.load(model_path))
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.rawCount", "nodeData.impurityStats",
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        "nodeData.split.leftCategoriesOrThreshold",
    ).toPandas()
    # treesMetadata rows: (tree id, tree metadata JSON, tree weight).
    meta = spark.read.parquet(f"{model_path}/treesMetadata").toPandas()
    weights = dict(zip(meta.iloc[:, 0], meta.iloc[:, -1]))
    # Two class counts in a node of a classifier, three moments in one of a regression tree.
    votes = len(nodes["impurityStats"].iloc[0]) == 2
    trees, tw = [], []
    for tid, g in nodes.groupby("treeID"):
        g = g.sort_values("id")
        n = int(g["id"].max()) + 1
        left = np.full(n, -1)
        right = np.full(n, -1)
        feat = np.full(n, -1)
        thr = np.zeros(n)
        val = np.zeros(n)
        cov = np.zeros(n)
        for r in g.itertuples(index=False):
            i = int(r.id)
            left[i], right[i] = int(r.leftChild), int(r.rightChild)
            val[i] = float(r.impurityStats[1] / sum(r.impurityStats)) if votes else float(r.prediction)
            cov[i] = float(r.rawCount)
            if r.leftChild >= 0:
                feat[i] = int(r.featureIndex)
                thr[i] = float(r.leftCategoriesOrThreshold[0])
        trees.append(Tree(left, right, feat, thr, val, cov))
        tw.append(1.0 / len(weights) if votes else float(weights[tid]))
    return trees, tw


def _read_forest(forest: Forest) -> tuple[list[Tree], list[float]]:
    cuts, trees = forest.cut_values(), []
    for t in forest.trees.orderBy("tree").toLocalIterator():
        left, feature, positive, cover = (np.array(t[c]) for c in ("left", "feature", "positive", "cover"))
        threshold = [cuts[f][b] if f >= 0 else 0.0 for f, b in zip(t["feature"], t["bin"])]
        trees.append(Tree(left, np.where(left < 0, -1, left + 1), feature, threshold, positive / cover, cover))
    return trees, [1.0 / len(trees)] * len(trees)


def _read_boosted(model: BoostedTrees) -> tuple[list[Tree], list[float]]:
    cuts, trees, weights = model.cut_values(), [], []
    for t in model.trees.orderBy("tree").collect():
        left = np.array(t["left"])
        threshold = [cuts[f][b] if child >= 0 else 0.0 for f, b, child in zip(t["feature"], t["bin"], left)]
        trees.append(Tree(left, np.where(left < 0, -1, left + 1), np.where(left < 0, -1, t["feature"]), threshold, t["value"], t["cover"]))
        weights.append(t["weight"])
    return trees, weights


#: Leaves with at most this many path features keep the result of every pattern.
TABLE_FEATURES = 6


def _path_shares(zeros: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """What each feature of a path gets of its leaf's value, for each pattern.

    Bit k of a pattern is set when the row follows the path at feature k;
    `zeros` are the shares of training rows that do.
    """
    m = len(zeros)
    points, weights = np.polynomial.legendre.leggauss(m // 2 + 1)
    t = (points + 1) / 2
    follows = (patterns[:, None] >> np.arange(m) & 1).astype(float)
    terms = t * follows[:, :, None] + (1 - t) * zeros[:, None]
    others = terms.prod(axis=1, keepdims=True) / terms
    return (others @ (weights / 2)) * (follows - zeros)


def leaf_rules(tree: Tree) -> list[tuple]:
    """Every leaf as (value, features, conditions, zeros, table).

    A repeated feature on a path acts as one: its share of training rows is the
    product of its splits' shares, and a row follows it only when it meets all
    its conditions.  What a leaf gives depends on the pattern of followed
    features alone; short paths have a table of all patterns.
    """
    leaves = []
    stack = [(0, {}, {})]
    while stack:
        j, conds, zeros = stack.pop()
        if tree.is_leaf(j):
            if conds:
                z = np.array(list(zeros.values()))
                table = _path_shares(z, np.arange(1 << len(z))) if len(z) <= TABLE_FEATURES else None
                leaves.append((float(tree.value[j]), np.array(list(conds)), list(conds.values()), z, table))
            continue
        f, thr = int(tree.feature[j]), float(tree.threshold[j])
        for child, left in ((int(tree.left[j]), True), (int(tree.right[j]), False)):
            below = {**conds, f: [*conds.get(f, []), (f, thr, left)]}
            stack.append((child, below, {**zeros, f: zeros.get(f, 1.0) * tree.cover[child] / tree.cover[j]}))
    return leaves


def _pattern(conditions, x: np.ndarray) -> np.ndarray:
    """Bit k is set when the row meets every condition on the leaf's k-th feature."""
    bits = np.zeros(x.shape[0], dtype=np.int64)
    for k, conds in enumerate(conditions):
        ok = np.ones(x.shape[0], dtype=bool)
        for feat, thr, left in conds:
            ok &= (x[:, feat] <= thr) if left else (x[:, feat] > thr)
        bits |= ok.astype(np.int64) << k
    return bits


def tree_shap(tree: Tree, x: np.ndarray, n_features: int,
              rules: list[tuple] | None = None) -> np.ndarray:
    """Path-dependent SHAP values (rows x features) of one tree's output.

    `rules` are the tree's leaves (found when omitted).
    """
    if rules is None:
        rules = leaf_rules(tree)
    # Rows that take the same side at every split get the same values: find those once.
    splits, same = np.flatnonzero(tree.left >= 0), None
    if len(splits) <= 62:
        sides = np.zeros(x.shape[0], dtype=np.int64)
        for k, j in enumerate(splits):
            sides |= (x[:, tree.feature[j]] <= tree.threshold[j]).astype(np.int64) << k
        _, first, same = np.unique(sides, return_index=True, return_inverse=True)
        x = x[first]
    phi = np.zeros((x.shape[0], n_features))
    for value, features, conditions, zeros, table in rules:
        patterns = _pattern(conditions, x)
        if table is None:
            found, patterns = np.unique(patterns, return_inverse=True)
            table = _path_shares(zeros, found)
        phi[:, features] += value * table[patterns]
    return phi if same is None else phi[same]


def ensemble_shap(trees: list[Tree], weights: list[float], x: np.ndarray, n_features: int,
                  scale: float = 1.0) -> tuple[np.ndarray, float]:
    """Weighted sum of per-tree SHAP values and the matching base value."""
    phi = np.zeros((x.shape[0], n_features))
    base = 0.0
    for t, w in zip(trees, weights):
        phi += w * tree_shap(t, x, n_features, rules=getattr(t, "rules", None))
        base += w * t.expected_value()
    return scale * phi, scale * base


def shap_arrays(df: DataFrame, trees: list[Tree], weights: list[float], features: list[str],
                scale: float = 2.0, key: str = "ticket_id") -> DataFrame:
    """ticket_id, feature_value, shap_value, base_value: one row per row of `df`,
    with an array entry per feature.  Store this form; `by_feature` unfolds it.

    `scale` = 2 turns an MLlib boosted classifier's ensemble sum F into the
    log-odds margin 2F of its probability 1 / (1 + exp(-2F)).
    """
    spark, width = df.sparkSession, len(features)
    # The leaves are found once here; their number is bounded by the model, not by the data.
    compiled = [leaf_rules(t) for t in trees]
    arrays = [(t.left, t.right, t.feature, t.threshold, t.value, t.cover) for t in trees]
    payload = spark.sparkContext.broadcast((arrays, compiled, list(weights), scale))

    def explain(batches):
        arr, rules, w, sc = payload.value
        t = [Tree(*a) for a in arr]
        for tree, r in zip(t, rules):
            tree.rules = r
        for batch in batches:
            n = batch.num_rows
            x = np.empty((n, width), order="F")
            for i in range(width):
                x[:, i] = batch.column(i + 1).to_numpy(zero_copy_only=False)
            phi, base = ensemble_shap(t, w, x, width, sc)
            ends = pa.array(np.arange(n + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.ListArray.from_arrays(ends, pa.array(v.reshape(-1))) for v in (x, phi)],
                 pa.array(np.full(n, base))], ["ticket_id", "feature_value", "shap_value", "base_value"])

    # Attribution is CPU-bound per row: a table in few pieces is spread over all cores, a large one has enough.
    rows, cores = df.select(key, *[F.col(c).cast("double") for c in features]), spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        rows = rows.repartition(cores)
    return rows.mapInArrow(explain, "ticket_id string, feature_value array<double>, shap_value array<double>, base_value double")


def by_feature(arrays: DataFrame, features: list[str]) -> DataFrame:
    """`shap_arrays` in long form: a row per ticket and feature."""
    names = F.array(*[F.lit(c) for c in features])
    return arrays.select("ticket_id", "base_value", F.inline(F.arrays_zip(names, "feature_value", "shap_value"))).toDF(
        "ticket_id", "base_value", "feature", "feature_value", "shap_value").select(
        "ticket_id", "feature", "feature_value", "shap_value", "base_value")


def shap_values(df: DataFrame, trees: list[Tree], weights: list[float], features: list[str],
                scale: float = 2.0, key: str = "ticket_id") -> DataFrame:
    """Long-form SHAP values of every row of `df` (all features, all rows)."""
    return by_feature(shap_arrays(df, trees, weights, features, scale, key), features)


def shap_importance(shap: DataFrame, top: int = 10) -> DataFrame:
    from pyspark.sql import Window

    agg = shap.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())
    return agg.select(F.row_number().over(w).cast("int").alias("rank"), "feature",
                      "mean_abs_shap").where(F.col("rank") <= top)


def shap_dependence(shap: DataFrame, importance: DataFrame, top: int = 3) -> DataFrame:
    ranks = F.broadcast(importance.where(F.col("rank") <= top).select("rank", "feature"))
    return shap.join(ranks, "feature").select("rank", "feature", "ticket_id", "feature_value",
                                               "shap_value")


def native_importance(importances, features: list[str], spark: SparkSession) -> DataFrame:
    """Impurity importance normalised to sum to 1, ranked (ties by feature)."""
    from pyspark.sql import Window

    vals = [float(v) for v in importances.toArray()]
    total = sum(vals)
    rows = [(f, (v / total) if total > 0 else 0.0) for f, v in zip(features, vals)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def compare_importance(native: DataFrame, shap_rank: DataFrame, top: int = 10) -> DataFrame:
    n = native.where(F.col("rank") <= top).select("feature", F.col("rank").alias("native_rank"))
    s = shap_rank.where(F.col("rank") <= top).select("feature", F.col("rank").alias("shap_rank"))
    j = n.join(s, "feature", "full")
    return j.select("feature", "native_rank", "shap_rank",
                    (F.col("native_rank").isNotNull() & F.col("shap_rank").isNotNull()).alias(
                        "in_both"))
