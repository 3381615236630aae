"""Toxicity scores from a weighted finite-state grammar of hostile clauses."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.labelled import held_out, labelled_sample
from ticketlens.llm.tables import table

#: Labelled documents used for the fit at most (about): half for the lexicon, half for the weights.
FIT_DOCUMENTS = 16_000
#: Largest learned lexicon, and fewest toxic documents that an entry is seen in.
LEXICON_SIZE, MIN_SEEN = 4000, 3
#: Lengths of word beginnings that are learned beside whole words, for inflected insults.
STEMS = (5, 6, 7, 8)

# Function words of English, German, French and Spanish that steer a clause.
TARGETS = frozenset("you your yours you're u he she they him her them du dich dir ihr euch sie tu toi te vous vos tú ti "
                    "usted ustedes vosotros".split())
NEGATIONS = frozenset("not no never isn't aren't wasn't don't nicht kein keine nie pas jamais aucun nunca jamás".split())
REPORTS = frozenset("said says say called calls wrote claimed quoted quote sagte nannte schrieb dit disait appelé dijo dice "
                    "llamó".split())
THREATS = frozenset("kill hurt destroy beat punch stab shoot burn töten schlagen tuer tuerai frapper matar golpear "
                    "matarte".split())

_WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)*")
_CLAUSE = re.compile(r"[.!?;:\n]+")


@dataclass(frozen=True)
class Transducer:
    """Rewrites symbols one by one.  `moves` maps (state, symbol) to (next state,
    symbol written); any other symbol is copied and leads to `fades[state]`."""

    moves: dict[tuple[int, str], tuple[int, str]]
    fades: tuple[int, ...] = (0,)

    def __call__(self, symbols: str) -> str:
        state, out = 0, []
        for s in symbols:
            state, written = self.moves.get((state, s), (self.fades[state], s))
            out.append(written)
        return "".join(out)


# Symbols: I insult, K threat, T target, N negation, R report, and . for the rest.
# Insults and threats become D and L when aimed at someone, i and k when
# negated, and r when somebody else's words are reported.  A target may stand on
# either side ("you idiot", "I will hurt you"), so the clause is read both ways.
_REACH = 4  # words over which a target or a negation holds
_FADE = (0, *range(0, _REACH))
AIMED = Transducer({**{(s, "T"): (_REACH, "T") for s in range(_REACH + 1)},
                    **{(s, a): (s, b) for s in range(1, _REACH + 1) for a, b in ("ID", "KL")}}, _FADE)
NEGATED = Transducer({**{(s, "N"): (_REACH, "N") for s in range(_REACH + 1)},
                      **{(s, a): (s, b) for s in range(1, _REACH + 1) for a, b in ("Ii", "Di", "Kk", "Lk")}}, _FADE)
REPORTED = Transducer({(0, "R"): (1, "R"), **{(1, a): (1, "r") for a in "IDKLik"}}, (0, 1))
GRAMMAR = (AIMED, lambda clause: AIMED(clause[::-1])[::-1], NEGATED, REPORTED)
MATCHES = "IDKLikr"


@dataclass
class HostileGrammar:
    """Lexicon weights (log odds of a toxic document) and the weight of each kind of match."""

    lexicon: dict[str, float]
    weights: list[float] = field(default_factory=lambda: [0.0] * (2 * len(MATCHES) + 1))

    def weight(self, word: str) -> float:
        found = self.lexicon.get(word)
        if found is None:
            found = max((self.lexicon.get(f"{word[:n]}*", 0.0) for n in STEMS if len(word) > n), default=0.0)
        return found

    def matches(self, text: str | None) -> list[float]:
        """For each kind of match: the strongest clause, and the sum over clauses (damped); then a constant."""
        strongest, total = dict.fromkeys(MATCHES, 0.0), dict.fromkeys(MATCHES, 0.0)
        text = (text or "").lower()
        hostile = {w: v for w in set(_WORD.findall(text)) if (v := self.weight(w)) > 0 or w in THREATS}
        for clause in _CLAUSE.split(text) if hostile else ():
            words = _WORD.findall(clause)
            if hostile.keys().isdisjoint(words):
                continue
            symbols = "".join("K" if w in THREATS else "I" if w in hostile else "T" if w in TARGETS else
                              "N" if w in NEGATIONS else "R" if w in REPORTS else "." for w in words)
            for step in GRAMMAR:
                symbols = step(symbols)
            for word, symbol in zip(words, symbols):
                if symbol in strongest:
                    value = max(hostile[word], 1.0)
                    strongest[symbol] = max(strongest[symbol], value)
                    total[symbol] += value
        return [*strongest.values(), *(math.log1p(v) for v in total.values()), 1.0]

    def score(self, text: str | None) -> float:
        z = sum(w * x for w, x in zip(self.weights, self.matches(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Words and word beginnings ('stem*') that mark toxic documents, with their
    smoothed log odds, from (text, label) rows.  At most LEXICON_SIZE entries."""
    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                seen = {0: Counter(), 1: Counter()}
                for text, label in zip(batch["text"][a:a + 500], batch["label"][a:a + 500]):
                    words = set(_WORD.findall(text.lower()))
                    seen[label].update(words)
                    seen[label].update({f"{w[:n]}*" for w in words for n in STEMS if len(w) > n})
                found = sorted(seen[0].keys() | seen[1].keys())
                yield pd.DataFrame({"term": pd.Series(found, dtype="object"),
                                    "toxic": pd.Series([seen[1][t] for t in found], dtype="int64"),
                                    "clean": pd.Series([seen[0][t] for t in found], dtype="int64")})

    totals = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    seen = sample.select("text", "label").mapInPandas(terms, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = (F.log((F.col("toxic") + 0.1) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))).alias("odds")
    best = (seen.where(F.col("toxic") >= MIN_SEEN).select("term", "toxic", odds).where("odds > 1.5")
            .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(LEXICON_SIZE))
    return {r["term"]: r["odds"] for r in best.collect()}


def fit_grammar(sample: DataFrame) -> HostileGrammar:
    """Fit on (text, label, draw) rows, label 1 for toxic.  The lexicon comes from
    one half of the rows and the weights of matches from the other, so that words
    learned by chance get no trust.  Without both labels every text scores alike."""
    half = F.col("draw") < 0.5
    grammar = HostileGrammar(learn_lexicon(sample.where(half)))

    @F.pandas_udf("array<double>")
    def matches(texts: pd.Series) -> pd.Series:
        return texts.map(grammar.matches)

    rows = sample.where(~half).select("label", matches("text").alias("x")).toPandas()
    width = len(grammar.weights)
    x = np.array(rows["x"].to_list()).reshape(-1, width)
    y = rows["label"].to_numpy(dtype=float)
    # A pull towards a sensible grammar decides what the sample does not show.
    prior = np.array([0.8 if m in "DL" else 0.4 if m in "IK" else 0.0 for m in MATCHES] + [0.0] * len(MATCHES) + [-2.0])
    at, pull = prior.copy(), np.append(np.full(width - 1, 1.0), 0.01)
    for _ in range(60):  # Newton steps of a penalised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (p - y) + pull * (at - prior))
        at = at - np.clip(step, -1, 1)
        at[:-1] = np.maximum(at[:-1], 0.0)  # a match never speaks for a text
    grammar.weights = at.tolist()
    return grammar


def score_toxicity(docs: DataFrame, grammar: HostileGrammar, text: str = "text") -> DataFrame:
    """Add `toxicity` (0 to 1; replaces a column of that name) from each whole
    text.  A text that is null or matches nothing gets the base score.  Every row
    is scored by itself: repeated rows stay, and an empty table stays empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(grammar.score)

    return docs.withColumn("toxicity", score(F.coalesce(F.col(text), F.lit(""))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    grammar = fit_grammar(labelled_sample(docs, table(spark, data_dir, "labels"), "toxic", FIT_DOCUMENTS))
    return score_toxicity(docs, grammar).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
