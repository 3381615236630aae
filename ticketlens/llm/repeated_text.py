"""Remove every long string that stands anywhere else in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.llm.bytes_of import mix
from ticketlens.llm.tables import saved, table

#: Bytes of a string that must not repeat, and of the short string that anchors it.
LENGTH, ANCHOR = 200, 81
#: Starts compared at once: all that share an anchor, then eight, then one.
STEPS = (LENGTH - ANCHOR + 1, 8, 1)

_BYTE = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


class _Text:
    """Hashes of any stretch of one text, and the anchor of each start."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        up, self.down = _power(len(codes) + 1)
        self.sums = np.append(np.zeros(1, np.uint64), np.cumsum(_BYTE[codes] * up[:-1], dtype=np.uint64))
        self.starts = max(0, len(codes) - LENGTH + 1)

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[first]) * self.down[first])

    def all_hashes(self, count: int, length: int) -> np.ndarray:
        """Of the `length` bytes from each of the first `count` places; only the high bits are well mixed."""
        return (self.sums[length:length + count] - self.sums[:count]) * self.down[:count] * np.uint64(0xFF51AFD7ED558CCD)

    def anchors(self) -> np.ndarray:
        """For each start, the first place of the smallest anchor hash within its
        string: equal strings have equal anchors at equal places."""
        count = self.starts + LENGTH - ANCHOR if self.starts else 0
        # 32 bits of the hash, then the place, so that one minimum finds both.
        high = np.uint64(0xFFFFFFFF00000000)
        least = self.all_hashes(count, ANCHOR) & high | np.arange(count, dtype=np.uint64)
        width = 1
        while width < STEPS[0]:
            step = min(width, STEPS[0] - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def pieces(self, step: int, places: list[dict] | None) -> tuple[np.ndarray, ...]:
        """Runs of starts with one anchor, cut at every `step` from it: a hash of
        the bytes that all strings of a full run share, one of all their bytes,
        the first start and the number of starts.  Only runs at `places` if given."""
        anchor = self.anchors()
        if step == STEPS[0]:
            first = np.append(np.zeros(min(1, self.starts), np.int64), np.flatnonzero(anchor[1:] != anchor[:-1]) + 1)
            n = np.diff(np.append(first, self.starts))
            if places is not None:
                wanted = np.isin(first, [p["start"] for p in places])
                first, n = first[wanted], n[wanted]
            core = anchor[first]
            return (self.hashes(core, core + ANCHOR), self.hashes(first, first + n - 1 + LENGTH), first, n)
        wanted = np.zeros(self.starts + 1, np.int64)
        for p in places or ():
            wanted[p["start"]] += 1
            wanted[p["start"] + p["n"]] -= 1
        at = np.flatnonzero(np.cumsum(wanted[:-1]) > 0)
        anchor = anchor[at]
        part = (anchor - at) // step
        new = np.ones(len(at), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]) | (np.diff(at) != 1)
        first = np.flatnonzero(new)
        n = np.diff(np.append(first, len(at)))
        core = anchor[first] - part[first] * step
        first = at[first]
        return (self.hashes(core, core + LENGTH - step + 1), self.hashes(first, first + n - 1 + LENGTH), first, n)


def _lists(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Array:
    ends = np.cumsum([0, *(len(p[0]) for p in parts)])
    columns = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0) for i in range(len(names))]
    arrays = [pa.array(c.view(np.int64)) if c.dtype == np.uint64 else pa.array(c, pa.int32()) for c in columns]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(arrays, names))


_PLACE = [T.StructField("start", T.IntegerType()), T.StructField("n", T.IntegerType())]
_CORE, _WHOLE = T.StructField("core", T.LongType()), T.StructField("whole", T.LongType())


@F.arrow_udf(T.ArrayType(T.StructType([_CORE, *_PLACE])))
def _survey(texts: pa.Array) -> pa.Array:
    """All anchors of each text.  Equal strings of one text have different anchors of equal hash."""
    pieces = [_Text(t.as_py()).pieces(STEPS[0], None) for t in texts.cast(pa.large_binary())]
    return _lists([(core, first, n) for core, _, first, n in pieces], ["core", "start", "n"])


@F.arrow_udf(T.ArrayType(T.StructType([_CORE, _WHOLE, *_PLACE])))
def _cut(texts: pa.Array, places: pa.Array, step: pa.Array) -> pa.Array:
    out = [_Text(t.as_py()).pieces(s.as_py(), p.as_py()) for t, p, s in zip(texts.cast(pa.large_binary()), places, step)]
    return _lists(out, ["core", "whole", "start", "n"])


def _covered(data: bytes, places: list[dict] | None, copied: bool) -> np.ndarray:
    """Which bytes lie in a repeated string."""
    if copied and len(data) >= LENGTH:
        return np.ones(len(data), bool)
    edge = np.zeros(len(data) + 1, np.int64)
    for p in places or ():
        edge[p["start"]] += 1
        edge[p["start"] + p["n"] - 1 + LENGTH] -= 1
    return np.cumsum(edge[:-1]) > 0


@F.arrow_udf(T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("n_spans", T.LongType()), T.StructField("kept_sha256", T.StringType())]))
def _strip(texts: pa.Array, places: pa.Array, copied: pa.Array) -> pa.Array:
    rows = []
    for t, p, c in zip(texts.cast(pa.large_binary()), places, copied):
        data = t.as_py()
        gone = _covered(data, p.as_py(), c.as_py())
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int(np.sum(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
        rows.append({"kept": kept, "n_removed": int(gone.sum()), "n_spans": spans,
                     "kept_sha256": hashlib.sha256(kept).hexdigest()})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                     ("kept_sha256", pa.string())]))


def _places(rows: DataFrame) -> DataFrame:
    """Places by text; there are no more of them than a text has bytes."""
    return rows.groupBy("text_hash").agg(F.collect_set(F.struct("start", "n")).alias("places"))


def _repeated_places(texts: DataFrame) -> Iterator[DataFrame]:
    """(text_hash, start, n): n starts in a row whose strings also start elsewhere.

    Every string belongs to the anchor it contains.  Strings of one anchor are
    compared all at once; where texts differ only beside a shared passage, in
    runs of eight, and there, at its very ends, one by one.
    """
    pieces = texts.select("text_hash", F.explode("pieces").alias("p"))
    for step in STEPS:
        pieces = saved(pieces.select("text_hash", "p.*"), "text-pieces")
        kinds = pieces.groupBy("core", "whole").agg(
            F.count("*").alias("seen"), F.min(F.struct("text_hash", "start", "n")).alias("one"))
        yield pieces.join(kinds.where("seen > 1").select("core", "whole"), ["core", "whole"]).select(
            "text_hash", "start", "n")
        if step > 1:
            unlike = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
            open_places = _places(kinds.join(unlike, "core").select("one.*"))
            finer = STEPS[STEPS.index(step) + 1]
            pieces = (texts.select("text_hash", "text").join(open_places, "text_hash")
                      .select("text_hash", _cut("text", "places", F.lit(finer)).alias("p"))
                      .select("text_hash", F.explode("p").alias("p")))


def remove_repeated_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """What is left of each distinct text without its repeated strings.

    Removes each byte covered by a LENGTH-byte string that also starts anywhere
    else, in the same text or another, overlaps included; strings are judged
    on the input.  One row per distinct text: `text_hash` (xxhash64 of the text,
    null counting as empty), `n_bytes`, `n_removed`, `n_spans` (runs of removed
    bytes), `kept_sha256` and `kept` (the bytes left; null where all are).
    Texts under LENGTH bytes are never touched.  A text that several rows
    repeat is removed whole.  Join on `text_hash` to get rows back.
    """
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).select(F.xxhash64("text").alias("text_hash"), "text")
    long_rows = rows.where(F.octet_length("text") >= LENGTH)
    anchors = saved(long_rows.select("text_hash", _survey("text").alias("a")).select("text_hash", F.inline("a")), "anchors")
    often = anchors.groupBy("core").agg(F.count("*").alias("seen")).where("seen > 1").select("core")
    places = _places(anchors.join(often, "core"))

    distinct = rows.groupBy("text_hash").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    met = distinct.join(places, "text_hash", "left")
    mine = F.col("places").isNotNull()
    texts = saved(met.select(
        "text_hash", "copies", F.octet_length("text").cast("long").alias("n_bytes"), mine.alias("suspect"),
        F.when(~mine, F.sha2("text", 256)).alias("whole_sha"), F.when(mine, F.col("text")).alias("text"), "places"), "texts")
    suspects = texts.where("suspect")
    cut = suspects.withColumn("pieces", _cut("text", "places", F.lit(STEPS[0])))
    found = None
    for more in _repeated_places(cut):
        found = more if found is None else found.unionByName(more)
    stripped = (suspects.drop("places").join(_places(found), "text_hash", "left")
                .select("text_hash", "n_bytes", _strip("text", "places", F.col("copies") > 1).alias("s"))
                .select("text_hash", "n_bytes", "s.n_removed", "s.n_spans", "s.kept_sha256", "s.kept"))
    clean = texts.where("not suspect").select(
        "text_hash", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        F.col("whole_sha").alias("kept_sha256"), F.lit(None).cast("binary").alias("kept"))
    return clean.unionByName(stripped)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it repeats text found elsewhere, and a
    digest of what remains."""
    docs = table(spark, data_dir, "documents")
    found = remove_repeated_text(docs).drop("kept")
    ids = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    return ids.join(found, "text_hash").select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
