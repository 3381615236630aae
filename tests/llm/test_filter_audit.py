"""The filter audit against a plain simulation of every chain."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from ticketlens.llm.filter_audit import audit_filters, shapley_shares

DOCS = "doc_id long, text string, lang string, good int, part string, n long"


def texts(count: int) -> list[str | None]:
    """Invented texts that fail various filters."""
    draw = random.Random(5)
    found = [None, "", " \n\t", "one", "É" * 300, "$", " ".join("ab" for _ in range(250))]
    for _ in range(count):
        kinds = draw.choice([20, 90, 300])
        words = [f"w{draw.randrange(kinds)}" for _ in range(draw.choice([50, 199, 200, 260]))]
        if draw.random() < 0.4:
            words = [w.upper() if draw.random() < 0.2 else w for w in words]
        found.append("\x0b ".join(words) + draw.choice(["", "", " #", " |"]))
    return found


def failures(rows):
    """The filters that each row fails, told straight from their definitions."""
    least = {}
    for i, text, _ in rows:
        least[text or ""] = min(least.get(text or "", i), i)
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": least[text] < i}
        yield i, lang or "", {letter for letter, failed in tests.items() if failed}


def test_equals_running_every_chain(spark):
    made = texts(60)
    rows = [(i, text, ["en", "de", None, ""][i % 4]) for i, text in enumerate(made + made[3:20] + made[3:8])]
    rows.append(rows[10])
    labels = [(i, int(i % 3 == 0), int(i % 7 == 0)) for i in range(0, 80, 2)] + [(1, None, None), (2, 1, None)]
    docs = spark.createDataFrame([(*r, 5, "x", 9) for r in rows], DOCS).repartition(5)
    got = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    marked = list(failures(rows))
    good = {i for i, q, _ in labels if q}
    toxic = {i for i, _, t in labels if t}

    want, shares = {}, Counter()
    for part in {p for _, p, _ in marked}:
        mine = [(i, failed) for i, p, failed in marked if p == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [i for i, failed in left if letter in failed]
                left = [(i, failed) for i, failed in left if letter not in failed]
                shares[part, letter] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(letter in f for _, f in mine) - len(gone),
                    sum(f == {letter} for _, f in mine), sum(i in good for i in gone), sum(i in toxic for i in gone))
    assert len(got) == len(want) == 3 * 600
    for r in got:
        assert tuple(r)[3:9] == want[r["part"], r["filter_order"], r["step"]]
        assert r["shapley"] == shares[r["part"], r["filter_order"][r["step"] - 1]]


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a", "en", 0, "", 0), (None, "a", "en", 0, "", 0), (4, "b", "en", 0, "", 0),
                                  (None, "b", "en", 0, "", 0)], DOCS)
    labels = spark.createDataFrame([(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {r["step"]: r for r in audit_filters(docs, labels).where("filter_order = 'EABCD'").collect()}
    assert (got[1]["removed"], got[1]["good_lost"], got[2]["removed"], got[5]["kept"]) == (1, 0, 3, 0)
    assert audit_filters(docs.limit(0), labels).count() == 0
    assert audit_filters(docs, labels.limit(0)).count() == 600


@pytest.mark.parametrize("players", [1, 2, 4])
def test_shares_are_mean_marginal_removals(players):
    draw = random.Random(players)
    removed = [0] + [draw.randrange(1000) for _ in range((1 << players) - 1)]
    orders = list(permutations(range(players)))
    for i, share in enumerate(shapley_shares(removed)):
        before = [sum(1 << j for j in order[:order.index(i)]) for order in orders]
        assert share * len(orders) == sum(removed[s | 1 << i] - removed[s] for s in before)
