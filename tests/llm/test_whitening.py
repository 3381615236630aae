"""Whitening against a direct calculation on small tables."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from ticketlens.llm.whitening import shifted_vectors, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, x int, n string"


def made_rows(count: int = 90, width: int = 20) -> list[tuple]:
    """Invented vectors: one that fills a third of the table, and odd ones."""
    draw = random.Random(8)
    rows = [(i, [draw.gauss(0, 1 + j) / 4 for j in range(width)]) for i in range(count)]
    rows += [(1000 + i, rows[4][1]) for i in range(count // 2)] + [rows[5]]
    rows += [(2000, None), (2001, [0.1, None]), (2002, [math.nan] * width), (2003, [math.inf] * width), (2004, [0.5] * 3), (2005, [])]
    return [(*r, 7, "x") for r in rows]


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_equals_direct_calculation(spark, weigh_copies):
    embeddings = spark.createDataFrame(made_rows(), SCHEMA).repartition(7)
    usable = {i: v for i, v, *_ in made_rows() if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    x = {i: tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v + [0] * (20 - len(v))) for i, v in usable.items()}
    fit = [*x.values(), x[5]] if weigh_copies else list(dict.fromkeys(x.values()))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(v, sums)] for v in fit])
    values, axes = np.linalg.eigh(centred.T @ centred / n)

    got = whiten(shifted_vectors(embeddings), weigh_copies=weigh_copies).collect()
    assert len(got) == len(x) + 1 and {r["vec_id"] for r in got} == x.keys()
    for r in got:
        away = [n * a - s for a, s in zip(x[r["vec_id"]], sums)]
        assert (r["n"], r["deviation"]) == (n, sum(a * a for a in away))
        want = (np.array(away) / n) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
        assert np.allclose(np.abs(r["whitened"]), np.abs(want), atol=1e-8)
        assert np.allclose(r["explained"], values[::-1][:16] / values.sum(), rtol=1e-9)
        assert r["identity_error"] < 1e-9


def test_few_and_far_vectors(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (2, [0.0, 1.0, 0.0])]
    table = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)
    got = whiten(shifted_vectors(table)).collect()
    assert [len(r["whitened"]) for r in got] == [3] * 3 and {round(abs(r["whitened"][0]), 9) for r in got} == {1.0}
    assert all(r["whitened"][1:] == [None, None] and r["explained"][0] > 0.999 for r in got)
    one = whiten(shifted_vectors(table.where("vec_id = 2"))).collect()
    assert [(r["n"], r["deviation"], r["explained"], r["identity_error"]) for r in one] == [(1, 0, [None] * 3, None)] * 2
    assert whiten(shifted_vectors(table.limit(0))).count() == 0
    far = spark.createDataFrame([(1, [1e30], 0, ""), (2, [-1e30], 0, ""), (3, [1e6], 0, "")], SCHEMA)
    got = {r["vec_id"]: r for r in whiten(shifted_vectors(far)).collect()}
    assert got[1]["deviation"] is None and got[3]["deviation"] is not None and got[1]["identity_error"] < 1e-9


def test_one_row_for_each_component(spark, tmp_path):
    spark.createDataFrame(made_rows(), SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path))
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert got.where("vec_id = 3").orderBy("component").toPandas()["component"].tolist() == list(range(1, 17))
