"""Model fitting with MLlib (and one exact closed-form ridge solve; for trees see `forest` and `boosted_trees`).

Feature matrices stay DataFrames; a `VectorAssembler` builds the vector
column only at the MLlib boundary.  Predictions come back keyed by
ticket_id (or date) with P(class 1) taken from the probability vector.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.boosted_trees import BoostedTrees, fit_boosted
from ticketlens.operators.forest import Forest, fit_forest


#: Leaves have no penalty.  What keeps 200 trees from learning noise are
#: the least gain of a split and the few features that a node may choose from;
#: both were chosen by the AUC of held-out training folds.
BOOSTED_PRESETS = {
    "deep": {"maxDepth": 6, "stepSize": 0.3, "minInstancesPerNode": 10, "minInfoGain": 0.02, "featureSubsetStrategy": "sqrt"},
    "wide": {"maxDepth": 5, "stepSize": 0.1, "minInstancesPerNode": 20, "minInfoGain": 0.003, "featureSubsetStrategy": "sqrt"},
}


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(df)


# ------------------------------------------------------------------ ridge


def ridge_fit(train: DataFrame, features: list[str], label: str, alpha: float = 1.0) -> dict:
    """Exact minimiser of sum (y - b - x.beta)^2 + alpha |beta|^2, b unpenalized.

    One distributed aggregate computes the sums that form the centred Gram
    matrix X'X and X'y (map-side partial sums, one row back); the small
    p x p system is solved on the driver.
    """
    p = len(features)
    x = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy")]
    aggs += [F.sum(x[i]).alias(f"s{i}") for i in range(p)]
    aggs += [F.sum(x[i] * y).alias(f"sy{i}") for i in range(p)]
    aggs += [F.sum(x[i] * x[j]).alias(f"s{i}_{j}") for i in range(p) for j in range(i, p)]
    r = train.agg(*aggs).collect()[0]
    n = float(r["n"])
    sx = np.array([r[f"s{i}"] for i in range(p)], dtype=float)
    sxy = np.array([r[f"sy{i}"] for i in range(p)], dtype=float)
    g = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            g[i, j] = g[j, i] = r[f"s{i}_{j}"]
    mx, my = sx / n, r["sy"] / n
    gc = g - n * np.outer(mx, mx)
    cxy = sxy - n * mx * my
    beta = np.linalg.solve(gc + alpha * np.eye(p), cxy)
    intercept = my - mx @ beta
    return {"features": list(features), "coefficients": beta.tolist(),
            "intercept": float(intercept)}


def ridge_predict(df: DataFrame, model: dict, out: str = "predicted") -> DataFrame:
    expr = F.lit(model["intercept"])
    for c, b in zip(model["features"], model["coefficients"]):
        expr = expr + F.lit(float(b)) * F.col(c).cast("double")
    return df.withColumn(out, expr)


def forest_regressor(train: DataFrame, features: list[str], label: str, trees: int = 200,
                     depth: int = 15, min_leaf: int = 5, seed: int = 42):
    rf = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees,
                               maxDepth=depth, minInstancesPerNode=min_leaf,
                               featureSubsetStrategy="all", seed=seed)
    return rf.fit(assemble(train, features))


# ------------------------------------------------------------ classifiers


def logistic_baseline(train: DataFrame, features: list[str], label: str = "resolved",
                      c: float = 1.0, max_iter: int = 1000):
    """L2 logistic regression minimising 1/2 |w|^2 + C sum log-loss (intercept free).

    MLlib minimises mean log-loss + lambda/2 |w|^2, so lambda = 1 / (C n).
    """
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=1.0 / (c * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=1e-12)
    return lr.fit(assemble(train, features))


def forest_classifier(train: DataFrame, features: list[str], label: str = "resolved",
                      trees: int = 200, seed: int = 42, depth: int = 30, tree_rows: int = 1_000_000) -> Forest:
    """Each tree learns from its own bootstrap sample of all rows, of about
    `tree_rows` rows when there are more, which one task can hold."""
    return fit_forest(train, assemble(train, features), features, label, trees, depth, seed, tree_rows)


def boosted_classifier(train: DataFrame, features: list[str], preset: str = "deep",
                       label: str = "resolved", trees: int = 200, seed: int = 42,
                       validation: str | None = None, **overrides) -> BoostedTrees:
    """Log-loss boosting with `trees` trees.  With `validation`, a boolean
    column, its rows are not learned from and end the fit once they stop gaining."""
    setting = {"subsamplingRate": 1.0, **BOOSTED_PRESETS[preset], **overrides}
    return fit_boosted(train, assemble(train, features), features, label, trees, setting, seed, validation)


def predict_proba(model, df: DataFrame, features: list[str], threshold: float = 0.5,
                  keep: list[str] | None = None) -> DataFrame:
    """ticket_id, kept columns, y_proba = P(class 1), y_pred = y_proba >= threshold."""
    keep = keep or []
    scored = model.transform(assemble(df, features))
    p1 = vector_to_array("probability").getItem(1)
    return scored.select("ticket_id", *keep, p1.alias("y_proba")).withColumn(
        "y_pred", (F.col("y_proba") >= threshold).cast("int"))


def random_param_maps(trials: int, seed: int = 42, trees: tuple[int, int] = (100, 500)
                      ) -> list[dict]:
    """Seeded draws over the boosted-tree search space.

    Depth 3-9, learning rate 0.01-0.3 (log), trees 100-500 (inclusive range
    `trees`), row share 0.6-1, feature share 0.6-1, min rows per leaf 1-7.
    MLlib's boosted trees have no L1/L2 leaf penalty; a small minimum
    information gain stands in for them.
    """
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(trials):
        out.append({
            "maxDepth": int(rng.integers(3, 10)),
            "stepSize": float(np.exp(rng.uniform(np.log(0.01), np.log(0.3)))),
            "maxIter": int(rng.integers(trees[0], trees[1] + 1)),
            "subsamplingRate": float(rng.uniform(0.6, 1.0)),
            "featureSubsetStrategy": f"{float(rng.uniform(0.6, 1.0)):.3f}",
            "minInstancesPerNode": int(rng.integers(1, 8)),
            "minInfoGain": float(np.exp(rng.uniform(np.log(1e-8), np.log(1e-2)))),
        })
    return out
