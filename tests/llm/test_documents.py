"""Operators on document texts: brute force, round trips and odd rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from ticketlens.llm.decontamination import MASKS, find_leaks
from ticketlens.llm.language import fit_dictionaries, identify_language
from ticketlens.llm.line_quality import fit_line_field, line_features, marginals, score_quality
from ticketlens.llm.near_duplicates import near_duplicates
from ticketlens.llm.pseudonyms import DEMO_KEY, KEY_SETTING, pseudonymize, secret_key
from ticketlens.llm.repeated_text import remove_repeated_text
from ticketlens.llm.shingles import band_keys
from ticketlens.llm.source_mix import cycle, mix_sources, mixed_documents
from ticketlens.llm.toxicity import AIMED, NEGATED, REPORTED, HostileGrammar, fit_grammar, score_toxicity

SCHEMA = "doc_id long, text string, n long, score double, key string"


def words(n: int, seed: int) -> str:
    """Invented words for tests."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, 0.5, "x") for i, t in texts], SCHEMA)


ODD = [(90, None), (91, ""), (92, "   \n "), (None, "no id here"), (93, "é" * 30_000), (94, "ab " * 20_000)]


def test_near_duplicates_match_all_pairs(spark):
    base = words(120, 1).split()
    texts = [(i, " ".join(base[:k] + [f"new{i}"] + base[k + 1:])) for i, k in enumerate([5, 50, 50, 90, 119], 1)]
    texts += [(0, " ".join(base)), (10, " ".join(base)), (10, " ".join(base)), (11, words(120, 2)), (12, "one two"),
              (13, "One TWO"), (14, "one two three")] + ODD
    got = {(r["doc_id"], r["text_hash"]): r for r in near_duplicates(frame(spark, texts)).collect()}

    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, root = {i: shingles(t) for i, t in texts if i is not None}, {}
    for i in sorted(sets):
        root.setdefault(i, i)
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                a, b = root.get(i, i), root.get(j, j)
                root = {k: min(a, b) if v in (a, b) else v for k, v in {**root, j: b}.items()}
    for (i, _), r in got.items():
        if i is not None:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[i]), root[i])
    assert near_duplicates(frame(spark, [])).count() == 0


def test_pairs_are_found_in_a_family_of_form_letters(spark):
    # Similarity is 0.84 between any two letters and 0.87 between the two of a pair.
    form = words(187, 20)
    texts = [(2 * i + j, f"{form} {words(3, 1000 + i)} {words(14, 2000 + 2 * i + j)}") for i in range(100) for j in (0, 1)]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i, _ in texts}


@pytest.mark.parametrize("size", [5, 6, 7])
def test_short_texts_share_a_band_with_their_shortened_copy(size):
    draw, lost = np.random.default_rng(size), 0
    for _ in range(1000):
        whole = draw.integers(0, 1 << 64, size, dtype=np.uint64)
        lost += not (band_keys(np.sort(whole)) == band_keys(np.sort(whole[:-1]))).any()
    assert lost <= 5  # the band formula expects 0.6 at most


def test_repeated_text_matches_byte_scan(spark):
    shared, other = words(60, 3), words(40, 4)
    texts = [(1, words(50, 5) + shared + words(20, 6)), (2, shared[30:] + words(9, 7)), (3, other), (4, other),
             (5, words(12, 8) + shared[100:350] + "x" + shared[100:350]), (6, "of " * 400), (7, words(70, 9))] + ODD
    seen = Counter()
    data = {t: (t or "").encode() for _, t in texts}
    for _, t in texts:
        seen.update(data[t][k:k + 200] for k in range(len(data[t]) - 199))
    expected = Counter()
    for t in {t or "" for _, t in texts}:
        raw = t.encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 199):
            if seen[raw[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        expected[(len(raw), sum(gone), len(re.findall(rb"\x01+", gone)), hashlib.sha256(kept).hexdigest())] += 1
    got = remove_repeated_text(frame(spark, texts)).collect()
    assert Counter((r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got) == expected
    assert remove_repeated_text(frame(spark, [])).count() == 0


def test_leaks_survive_substitutions(spark):
    item = words(30, 10)
    changed = " ".join("other" if i in (4, 13, 22) else w for i, w in enumerate(item.split()))
    docs = frame(spark, [(1, words(40, 11) + " " + item.upper() + "!"), (2, words(9, 12) + " " + changed), (3, words(80, 13)),
                         (4, " ".join(item.split()[:6]))] + ODD)
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, ""), (10, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["words"]) for r in find_leaks(docs, items).collect()}
    assert got == {(1, 7, 30), (2, 7, 27)}
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_masks_meet_every_accepted_overlap():
    ones = [[i for i, m in enumerate(mask) if m == "1"] for mask in MASKS]
    for size in (8, 9):
        for equal in map(set, itertools.combinations(range(2 * size), size)):
            assert any(all(at + i in equal for i in mask) for mask in ones for at in equal)


def test_leaks_of_short_and_much_changed_items(spark):
    item, short = words(16, 30), words(3, 31)
    changed = " ".join(w if i % 2 else "other" for i, w in enumerate(item.split()))
    docs = frame(spark, [(1, f"{words(9, 32)} {changed}"), (2, f"{words(5, 33)} {short}."), (3, short.rsplit(" ", 1)[0])])
    items = spark.createDataFrame([(7, item), (8, short)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["words"]) for r in find_leaks(docs, items).collect()} == {(1, 7, 8), (2, 8, 3)}


def test_pseudonyms_keep_format_and_links(spark):
    # All personal data below is made up for the test.
    card, text = "4111111111111111", "mail ann.b@site.example.org, +1 (202) 555-0147, 10.20.30.40, born 1984-02-29, card {}; ok 2.0"
    docs = frame(spark, [(1, text.format(card)), (2, f"again {card}"), (3, "card 4111111111111112 on 2023-13-45")] + ODD)
    rows = pseudonymize(docs, "k").collect()
    got = {r["doc_id"]: r["text"] for r in rows}
    shape = r"mail [a-z]{3}\.[a-z]@[a-z]{4}\.[a-z]{7}\.org, \+1 \(\d{3}\) \d{3}-\d{4}, [\d.]+, born \d{4}-\d\d-\d\d, card (\d{16}); ok 2\.0"
    new = re.fullmatch(shape, got[1])[1]
    assert new != card and got[2] == f"again {new}"
    digits = [int(c) for c in reversed(new)]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert got[3] == "card 4111111111111112 on 2023-13-45"
    assert {(i, got[i]) for i, _ in ODD} == set(ODD)
    assert pseudonymize(docs, "k2").where("doc_id = 2").first()["text"] != got[2]


def test_numbers_are_linked_however_they_are_written(spark):
    # Public test card number and a made-up phone number.
    texts = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "(202) 555-0147", "202-555-0147"]
    got = {r["doc_id"]: r["text"] for r in pseudonymize(frame(spark, list(enumerate(texts))), "k").collect()}
    assert [re.sub(r"\d", "0", got[i]) for i in range(5)] == [re.sub(r"\d", "0", t) for t in texts]
    digits = [re.sub(r"\D", "", got[i]) for i in range(5)]
    assert len(set(digits[:3])) == len(set(digits[3:])) == 1 and digits[0] != "4" + "1" * 15


def test_day_first_and_month_first_dates_stay_apart(spark):
    dates = sorted({f"{a:02}/{b:02}/1999" for m in range(1, 13) for d in range(1, 29) for a, b in ((m, d), (d, m))})
    got = {r["text"] for r in pseudonymize(frame(spark, list(enumerate(dates))), "k").collect()}
    assert len(got) == len(dates) and all(re.fullmatch(r"\d\d/\d\d/\d{4}", t) for t in got)


def test_signs_are_no_letters_and_repeats_are_one_text(spark):
    rows = [(i, "the same text of words, again and again", "en") for i in range(3000)] + [(9000 + i, words(40, i), "xx") for i in range(30)]
    found = fit_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert b"same text" in found["en"][0] and found["xx"][0]
    got = identify_language(frame(spark, [(1, "½ ² 12"), (2, "the same text")]), found).orderBy("doc_id").collect()
    assert [r["language"]["best"] for r in got] == ["und", "en"]


def test_different_values_get_different_pseudonyms(spark):
    dates = [f"{y}-{m:02}-{d:02}" for y in (1950, 2001) for m in range(1, 13) for d in range(1, 29)]
    got = pseudonymize(frame(spark, list(enumerate(dates))), "k").collect()
    assert len({r["text"] for r in got}) == len(dates)


@pytest.mark.parametrize("parts", [[1], [5, 3, 2], [700, 150, 100, 49, 1], [1] * 7])
def test_cycle_stays_within_one_block(parts):
    slots, total = cycle(parts), sum(parts)
    done = [0] * len(parts)
    for t, s in enumerate(slots, 1):
        done[s] += 1
        assert all(abs(n - t * a / total) < 1 for n, a in zip(done, parts))
    assert done == parts


def test_mix_keeps_every_row(spark):
    rows = [(i, "a" if i % 3 else None, i % 5) for i in range(3000)] + [(1, "a", 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, blocks long").withColumnRenamed("blocks", "mix_source")
    got = mix_sources(docs, {"a": 3.0, None: 1.0}, block_docs=10).collect()
    assert Counter((r[0], r[1], r[2]) for r in got) == Counter(rows)
    early = [r for r in got if r["in_ratio"]]
    slots = {(r["mix_slot"], r["source"]) for r in early}
    assert abs(sum(s == "a" for _, s in slots) / len(slots) - 0.75) < 0.05
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_fills_every_block(spark):
    docs = spark.createDataFrame([(i, "a" if i % 3 else None) for i in range(3000)], "doc_id long, source string")
    sizes = Counter((r["source"], r["mix_slot"]) for r in mix_sources(docs, block_docs=64).collect())
    for name, n in (("a", 2000), (None, 1000)):
        assert [c for (s, _), c in sorted(sizes.items(), key=lambda x: x[0][1]) if s == name] == [64] * (n // 64) + [n % 64]


def test_mix_takes_maps_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a", {"k": i % 2}) for i in range(300)], "doc_id long, source string, place map<string,int>")
    got = mix_sources(docs, block_docs=64)
    assert got.columns[:3] == docs.columns
    assert sorted(Counter(r["mix_slot"] for r in got.collect()).values()) == [44, 64, 64, 64, 64]


def test_targets_on_either_side(spark):
    grammar = HostileGrammar({"fool": 2.0})
    for text, kind in (("you fool", "D"), ("a fool like you", "D"), ("i will hurt you", "L"), ("they hurt badly", "L"),
                       ("what a fool", "I"), ("it may hurt", "K"), ("you are not a fool", "i")):
        found = dict(zip("IDKLikr", grammar.matches(text)))
        assert [k for k, v in found.items() if v] == [kind], text


def test_capitals_of_other_scripts():
    share = [line_features(t)[0][0][1] for t in ("ДОМ дом", "дом дом", "字字字 字字字")]
    assert share == [3 / 7, 0.0, 0.0]


def test_key_comes_from_the_session(spark):
    assert secret_key(spark) == DEMO_KEY
    spark.conf.set(KEY_SETTING, "made up for this test")
    try:
        assert secret_key(spark) == "made up for this test"
    finally:
        spark.conf.unset(KEY_SETTING)


def test_mixed_documents_are_whole(spark, tmp_path):
    docs = frame(spark, [(i, words(9, i)) for i in range(50)]).withColumnRenamed("key", "source")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = mixed_documents(spark, str(tmp_path))
    assert Counter(got.select(docs.columns).collect()) == Counter(docs.collect())


def test_language_of_odd_texts(spark):
    labelled = spark.createDataFrame([(i, " ".join(random.Random(i).choices(w.split(), k=60)), g) for i in range(60) for g, w in (
        ("en", "the and of with which house water people under there"), ("de", "der und das nicht welche haus wasser leute unter"))],
        "doc_id long, text string, lang string")
    docs = frame(spark, [(1, "people under the water with the house"), (2, "Leute unter das Wasser und nicht der"), (3, "123 !"), *ODD])
    got = {r["doc_id"]: r["language"] for r in identify_language(docs, fit_dictionaries(labelled)).collect()}
    assert (got[1]["best"], got[2]["best"]) == ("en", "de") and {got[i]["best"] for i in (3, 90, 91, 92)} == {"und"}
    assert all(0 <= g["margin"] <= 1 for g in got.values())
    assert identify_language(docs, {}).where("language.best <> 'und'").count() == 0


def test_forward_backward_matches_enumeration():
    unary, link = np.array([0.3, -1.0, 2.0, 0.7, -0.2]), np.array([[0.5, -0.3], [0.1, 0.9]])
    p, pairs = marginals(unary, link, np.array([3, 0, 2]))
    for start, n in ((0, 3), (3, 2)):
        weight = {y: np.exp(sum(unary[start + i] * v for i, v in enumerate(y)) + sum(link[a, b] for a, b in zip(y, y[1:])))
                  for y in itertools.product((0, 1), repeat=n)}
        for i in range(n):
            assert p[start + i] == pytest.approx(sum(w for y, w in weight.items() if y[i]) / sum(weight.values()))
    assert pairs.sum() == pytest.approx(3)


def test_quality_learns_lines(spark):
    good = [(f"{words(12, i)}.\n{words(9, i + 500)}.", 1) for i in range(60)]
    bad = [(f"{words(6, i)}.\n" + "BUY!! NOW!! %%% " * 12, 0) for i in range(60)]
    field = fit_line_field(spark.createDataFrame(good + bad, "text string, label int"))
    docs = frame(spark, [(1, words(12, 900) + "."), (2, "BUY!! NOW!! %%% " * 15), *ODD])
    got = {r["doc_id"]: r["quality_score"] for r in score_quality(docs, field).collect()}
    assert got[1] > 0.5 > 0.3 > got[2] and all(0 <= s <= 1 for s in got.values()) and got[90] == got[91]
    empty = fit_line_field(spark.createDataFrame([], "text string, label int"))
    assert score_quality(docs, empty).where("quality_score <> 0.5").count() == 0


def test_grammar_steps():
    assert AIMED("T..I.....I") == "T..D.....I"
    assert NEGATED(AIMED("TN.I")) == "TN.i"
    assert REPORTED("I.R.I") == "I.R.r"


def test_toxicity_learns_words(spark):
    # The insults are nonsense words made up for the test.
    rows = [(words(20, i) + (" you zorgling " if i % 4 == 0 else " ") + words(5, i + 900), int(i % 4 == 0), (i % 8 < 4) / 2) for i in range(400)]
    grammar = fit_grammar(spark.createDataFrame(rows, "text string, label int, draw double"))
    docs = frame(spark, [(1, "such a zorgling you are"), (2, words(30, 5000)), *ODD])
    got = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, grammar).collect()}
    assert got[1] > 0.5 > got[2] and got[90] == got[91] == got[2]
    assert HostileGrammar({}).score("") == 0.5
