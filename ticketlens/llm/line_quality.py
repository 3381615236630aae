"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.labelled import held_out, labelled_sample
from ticketlens.llm.tables import table

#: Labelled documents the field is fitted on, at most (about).
FIT_DOCUMENTS = 4000
#: Documents scored at least this are kept.
MIN_SCORE = 0.3

_SYMBOLS = re.compile(r"[^\w\s.,;:'\"()!?-]|[!?]{2,}")
_DIGIT = re.compile(r"\d")
#: Latin, Greek and Cyrillic capitals; other scripts have none.
_UPPER = re.compile(r"[A-ZÀ-ÖØ-ÞΑ-ΩА-ЯЁ]")


def _line(line: str) -> list[float]:
    """What one line looks like, each value within 0 and about 1."""
    words = line.split()
    n, chars = max(1, len(words)), max(1, len(line))
    again = sum(a == b for a, b in zip(words, words[1:])) / n
    letters = sum(map(len, words))
    return [len(_SYMBOLS.findall(line)) / n, len(_UPPER.findall(line)) / chars, again,
            len(set(words)) / n, min(2.0, letters / n / 10), len(_DIGIT.findall(line)) / chars,
            float(line.rstrip()[-1:] in set(".!?:;\"')")), min(1.0, n / 20)]


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(features, lengths) of the lines with text: each line's own values, those
    of the lines before and after, whether it repeats one of them, and a constant."""
    lines = [x for x in (text or "").split("\n") if x.strip()]
    if not lines:
        return np.zeros((0, 26)), np.zeros(0)
    own = np.array([_line(x) for x in lines])
    before, after = np.vstack([own[:1], own[:-1]]), np.vstack([own[1:], own[-1:]])
    same = np.array([0.0] + [float(a == b) for a, b in zip(lines, lines[1:])])
    rest = np.maximum(same, np.append(same[1:], 0.0))
    return np.column_stack([own, before, after, rest, np.ones(len(lines))]), np.array([float(len(x)) for x in lines])


def _chains(starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(earlier, later) line numbers, step by step, for all chains at once."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    for step in range(1, int(lengths.max(initial=0))):
        at = starts[:np.searchsorted(-lengths, -step, side="left")] + step
        yield at - 1, at


def marginals(unary: np.ndarray, link: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains of two states laid end to end.

    `unary` is each line's score for being good (bad scores 0), `link` the 2x2
    scores of neighbouring states.  Returns the probability of good for each
    line, and the expected count of each pair of neighbouring states.
    """
    score = np.column_stack([np.zeros(len(unary)), unary])
    starts = np.cumsum(lengths) - lengths
    forward, backward = score.copy(), np.zeros_like(score)
    steps = list(_chains(starts, lengths))
    for a, b in steps:
        forward[b] += np.logaddexp(forward[a, 0, None] + link[0], forward[a, 1, None] + link[1])
    for a, b in reversed(steps):
        ahead = score[b] + backward[b]
        backward[a] = np.logaddexp(link[:, 0] + ahead[:, [0]], link[:, 1] + ahead[:, [1]])
    both = forward + backward
    total = np.logaddexp(both[:, 0], both[:, 1])
    pairs = np.zeros((2, 2))
    inner = np.ones(len(unary), bool)
    inner[starts[lengths > 0]] = False
    b = np.flatnonzero(inner)
    for i in (0, 1):
        for j in (0, 1):
            pairs[i, j] = np.exp(forward[b - 1, i] + link[i, j] + score[b, j] + backward[b, j] - total[b]).sum()
    return np.exp(both[:, 1] - total), pairs


@dataclass
class LineField:
    """Fitted weights, and the line from a document's mean marginal to its score."""

    weights: np.ndarray
    link: np.ndarray
    slope: float
    offset: float

    def good(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return marginals(features @ self.weights, self.link, lengths)[0]

    def score(self, shares: np.ndarray) -> np.ndarray:
        clipped = np.clip(shares, 1e-4, 1 - 1e-4)
        return 1 / (1 + np.exp(-(self.slope * np.log(clipped / (1 - clipped)) + self.offset)))


def _train(features: np.ndarray, lengths: np.ndarray, good: np.ndarray, rounds: int = 250) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood with a small quadratic penalty, by Adam."""
    n, width = features.shape
    inner = np.ones(n, bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    b = np.flatnonzero(inner)
    seen = np.array([[np.sum((good[b - 1] == i) & (good[b] == j)) for j in (0, 1)] for i in (0, 1)], float)
    at, first, second = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for t in range(1, rounds + 1):
        p, pairs = marginals(features @ at[:width], at[width:].reshape(2, 2), lengths)
        slope = np.append(features.T @ (p - good), (pairs - seen).ravel()) / n + 1e-4 * at
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        at -= 0.1 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return at[:width], at[width:].reshape(2, 2)


def _shares(good: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities, per document (no line: 0.5)."""
    of = np.repeat(np.arange(len(lengths)), lengths)
    total = np.bincount(of, sizes, minlength=len(lengths))
    return np.where(total > 0, np.bincount(of, sizes * good, minlength=len(lengths)) / np.maximum(total, 1), 0.5)


def fit_line_field(sample: DataFrame) -> LineField:
    """Fit on (text, label) rows, label 1 for good documents.

    Labels come for documents, not lines: every line first takes its
    document's label; then lines of bad documents that the field finds good
    are relabelled, and the field is fitted again.  Only line features reach
    the driver, of a sample whose size the caller bounds.  Without rows every
    document scores 0.5.
    """
    @F.pandas_udf("struct<x:array<float>,sizes:array<float>>")
    def features(texts: pd.Series) -> pd.DataFrame:
        made = [line_features(t) for t in texts]
        return pd.DataFrame({"x": [x.ravel().astype("f4") for x, _ in made], "sizes": [s.astype("f4") for _, s in made]})

    rows = sample.select("label", features("text").alias("f")).select("label", "f.*").toPandas()
    rows = rows[rows["sizes"].map(len) > 0]
    if rows["label"].nunique() < 2:
        return LineField(np.zeros(26), np.zeros((2, 2)), 0.0, 0.0 if rows.empty else 4.0 * (2 * rows["label"].iloc[0] - 1))
    lengths = rows["sizes"].map(len).to_numpy()
    x = np.concatenate(rows["x"].to_list()).reshape(-1, 26).astype(float)
    sizes, label = np.concatenate(rows["sizes"].to_list()).astype(float), rows["label"].to_numpy()
    lines = np.repeat(label, lengths).astype(float)
    weights, link = _train(x, lengths, lines)
    good = marginals(x @ weights, link, lengths)[0]
    weights, link = _train(x, lengths, np.where((lines == 0) & (good > 0.5), 1.0, lines))
    field = LineField(weights, link, 1.0, 0.0)
    share = np.clip(_shares(field.good(x, lengths), sizes, lengths), 1e-4, 1 - 1e-4)
    inputs = np.column_stack([np.log(share / (1 - share)), np.ones(len(share))])
    at = np.array([1.0, 0.0])
    for _ in range(50):  # Newton steps of a logistic regression with a weak pull to (1, 0)
        p = 1 / (1 + np.exp(-inputs @ at))
        pull = np.array([1.0, 0.1])
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag(pull),
                               inputs.T @ (p - label) + pull * (at - np.array([1.0, 0.0])))
        at = at - np.clip(step, -1, 1)
    field.slope, field.offset = float(max(at[0], 0.0)), float(at[1])
    return field


def score_quality(docs: DataFrame, field: LineField, text: str = "text") -> DataFrame:
    """Add `quality_score` (0 to 1, higher is better; replaces a column of that
    name) from all lines of each whole text.  A text without any line gets the
    score of an undecided document."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for a in range(0, len(texts), 500):
            made = [line_features(t) for t in texts.iloc[a:a + 500]]
            lengths = np.array([len(s) for _, s in made], int)
            x, sizes = np.concatenate([m[0] for m in made]), np.concatenate([m[1] for m in made])
            out.append(field.score(_shares(field.good(x, lengths), sizes, lengths)))
        return pd.Series(np.concatenate(out) if out else [], dtype="float64")

    return docs.withColumn("quality_score", score(F.col(text)))


def fitted_quality(spark: SparkSession, data_dir: str) -> LineField:
    return fit_line_field(labelled_sample(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"),
                                          "quality", FIT_DOCUMENTS))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fitted_quality(spark, data_dir))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= MIN_SCORE).cast("int").alias("predicted"))
