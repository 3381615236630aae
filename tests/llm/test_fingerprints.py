"""Fingerprints and their groups against plain Python and all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ticketlens.llm.components import connected_components
from ticketlens.llm.fingerprints import fingerprints, group_by_fingerprint, near_fingerprints


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict, distance: int) -> dict:
    """Smallest key that chains of near fingerprints reach, by comparing all pairs."""
    root = {k: k for k in sorted(prints)}
    for a in root:
        for b in root:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def made_texts() -> list[str | None]:
    """Invented texts, odd ones first."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(500)}" for _ in range(400)]
    texts = [None, "", " \t ", "one", "One", "ONE two", " one  TWO", "one two\x0bthree", "É é É", "a b c a b c", "ß " * 70_000]
    for i in range(60):
        words = list(base)
        words[draw.randrange(400)] = f"new{i}"
        texts.append(draw.choice([" ", "\n", "  "]).join(words[:draw.choice([400, 399, 30])]))
    return texts + [" ".join(f"v{draw.randrange(99)}" for _ in range(8)) for _ in range(40)]


def test_fingerprints_equal_plain_python():
    texts = made_texts()
    got = np.concatenate(list(fingerprints(pa.array(texts)))).view(np.uint64)
    assert got.tolist() == [simhash(t) for t in texts]
    assert not list(fingerprints(pa.array([], pa.string())))


def test_groups_equal_all_pairs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(made_texts())]
    rows += [rows[20], (500, rows[20][1], "x", 1), (None, "only this row", "x", 1), (None, "one", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, n int")
    prints = {i: simhash(t) for i, t, *_ in rows if i is not None}
    want = groups(prints, 2)
    got = group_by_fingerprint(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r["doc_id"] is not None:
            assert (r["fingerprint"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", want[r["doc_id"]])
    assert sorted(r["component_id"] is None for r in got if r["doc_id"] is None) == [False, True]
    assert group_by_fingerprint(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("distance", "most"), [(2, 1 << 17), (2, 20), (0, 20), (1, 3), (3, 50), (20, 1 << 17)])
def test_trie_join_equals_all_pairs(spark, distance, most):
    draw = random.Random(distance)
    prints = {draw.getrandbits(64) for _ in range(40)} | {0, 1, 2**64 - 1, 2**63, 7}
    for centre in list(prints)[:12]:  # families that share most of their bits
        prints |= {centre ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for _ in range(15)}
        prints |= {centre ^ draw.getrandbits(5) for _ in range(10)}
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fp long")
    found = connected_components(near_fingerprints(table, distance, most)).collect()
    got, want = {}, {}
    for r in found:
        got.setdefault(r["root"], set()).add(r["node"] % 2**64)
    for p, root in groups({p: p for p in prints}, distance).items():
        want.setdefault(root, set()).add(p)
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)
