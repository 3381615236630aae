"""Near-duplicate documents by SimHash fingerprints and a self-join of their binary trie.

Two fingerprints that differ in at most d of 64 bits agree on one of d + 1
blocks of bits.  For each block, the fingerprints are turned so that it comes
first; below every value of the block hangs a binary trie, joined with itself:
pairs of nodes go down together, add up the bits in which they differ, and are
left as soon as these are more than d.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.llm.bytes_of import byte_slices
from ticketlens.llm.components import connected_components
from ticketlens.llm.hot_keys import attach
from ticketlens.llm.tables import saved, table

SHINGLE_WORDS = 3
SEED = 42
#: Largest number of differing bits of a link.
MAX_DISTANCE = 2
#: Fingerprints below one pair of trie nodes that a task takes; fuller pairs are split.
MOST_IN_TASK = 1 << 17
#: Levels of the trie that a split goes down.
STEP = 4
_CHUNK = 1 << 16
_NODES = ["turn", "depth", "a", "b"]


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts joined by single spaces, and where each shingle
    starts and ends in them and which text it belongs to."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # words never cross texts
    before = np.append(True, space) | edge
    after = np.append(space, True) | edge
    first, last = np.flatnonzero(~space & before[:-1]), np.flatnonzero(~space & after[1:] if len(data) else space)
    keep = ~space
    keep[1:] |= ~space[:-1]
    place = np.cumsum(keep)
    lower = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    line = np.where(space, np.uint8(32), lower)[keep].tobytes()
    starts, ends = place[first] - 1, place[last]
    bounds = np.searchsorted(first, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    word, stop = np.arange(len(first)), bounds[1:][owner]
    whole = (word + SHINGLE_WORDS <= stop) | (word == bounds[:-1][owner])
    tail = np.minimum(word + SHINGLE_WORDS, stop) - 1
    return line, starts[whole], ends[tail[whole]], owner[whole]


def fingerprints(texts: pa.Array) -> Iterator[np.ndarray]:
    """SimHash of each text, in runs of consecutive texts."""
    digest = xxhash.xxh64_intdigest
    for data, offsets in byte_slices(texts):
        line, starts, ends, owner = _shingles(data, offsets)
        ones = np.zeros((len(offsets) - 1, 64), np.int64)
        for a in range(0, len(starts), _CHUNK):
            part = slice(a, a + _CHUNK)
            hashes = np.array([digest(line[s:e], SEED) for s, e in zip(starts[part].tolist(), ends[part].tolist())], "<u8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            first = np.flatnonzero(np.diff(owner[part], prepend=-1))
            ones[owner[part][first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
        half = np.bincount(owner, minlength=len(ones))[:, None]
        yield np.packbits(ones * 2 > half, axis=1, bitorder="little").view("<i8").ravel()


@F.arrow_udf(T.LongType())
def simhash(texts: pa.Array) -> pa.Array:
    """64-bit SimHash: a bit is set if over half of the shingles' hashes have it.
    Zero for a text without words."""
    return pa.array(np.concatenate([np.zeros(0, np.int64), *fingerprints(texts)]))


def _blocks(prints: DataFrame, distance: int) -> tuple[int, DataFrame]:
    """Width of a block, and every fingerprint once for each block, turned so that it comes first.
    Over 15 bits leave no blocks; the whole trie is then joined from its root."""
    width = 64 // (distance + 1) // STEP * STEP
    blocks = distance + 1 if width else 1
    turned = [f"struct({t * width} AS turn, shiftleft(fp, {t * width}) | "
              f"{f'shiftrightunsigned(fp, {64 - t * width})' if t * width else '0L'} AS key)" for t in range(blocks)]
    node = f"shiftrightunsigned(key, {64 - width})" if width else "0L"
    return width, (prints.selectExpr(f"inline(array({', '.join(turned)}))")
                   .selectExpr("turn", f"{width} AS depth", f"{node} AS a", f"{node} AS b", "key"))


def _lower_pairs(members: DataFrame, distance: int) -> DataFrame:
    """Members of node pairs, moved to the pairs of nodes STEP levels below."""
    masks = [m for m in range(1 << STEP) if m.bit_count() <= distance]
    own = f"shiftrightunsigned(key, 64 - depth - {STEP})"
    other = f"shiftleft(IF(shiftrightunsigned({own}, {STEP}) = a, b, a), {STEP})"
    return (members.selectExpr("turn", "depth", "key", f"{own} AS own", f"{other} | ({own} & {(1 << STEP) - 1}) AS near",
                               f"explode(array({', '.join(map(str, masks))})) AS mask")
            .selectExpr("turn", f"depth + {STEP} AS depth", "own", "near ^ mask AS other", "key")
            .where(f"bit_count(own ^ other) <= {distance}")
            .selectExpr("turn", "depth", "least(own, other) AS a", "greatest(own, other) AS b", "key"))


def _bounded_pairs(members: DataFrame, distance: int, most: int) -> DataFrame:
    """The same node pairs, those with over `most` members replaced by pairs
    further down the trie.  One block may hold a third of all fingerprints."""
    ready = []
    while True:
        full = saved(members.groupBy(_NODES).agg(F.count("*").alias("n")).where(F.col("n") > most).drop("n"), "full-nodes")
        if full.isEmpty():
            break
        ready.append(members.join(full, _NODES, "left_anti"))
        members = saved(_lower_pairs(members.join(full, _NODES), distance), "node-pairs")
    for part in ready:
        members = members.unionByName(part)
    return members


def _merge(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Roots of all places once the places x and y are linked."""
    while True:
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        apart = low != high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def join_tries(keys: np.ndarray, pairs: np.ndarray, width: int, distance: int) -> np.ndarray:
    """Root of every key's group, linking keys that differ in at most `distance` bits.

    `keys` are unsigned and sorted within each range; a row of `pairs` holds
    two ranges of them, equal or apart, whose first `width` bits agree.  A
    range of sorted keys is a node: its keys with the next bit set come last.
    """
    root = np.arange(len(keys))
    bits = keys[None, :] >> np.arange(63 - width, -1, -1, dtype=np.uint64)[:, None] & np.uint64(1)
    ones = np.zeros((64 - width, len(keys) + 1), np.int32)
    np.cumsum(bits, axis=1, out=ones[:, 1:])
    stack = [(0, pairs[a:a + _CHUNK], np.zeros(len(pairs[a:a + _CHUNK]), np.int8)) for a in range(0, len(pairs), _CHUNK)]
    while stack:
        level, nodes, differing = stack.pop()
        a, a_end, b, b_end = nodes.T
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = np.bitwise_count(keys[x] ^ keys[y]) <= distance
        root = _merge(root, x[near], y[near])
        if level == 64 - width:
            continue
        a, a_end, b, b_end, differing = a[~single], a_end[~single], b[~single], b_end[~single], differing[~single]
        seen = ones[level]
        a_mid, b_mid = a_end - (seen[a_end] - seen[a]), b_end - (seen[b_end] - seen[b])
        twice = a == b  # a node with itself: one of its two mixed pairs is enough
        below = [(a, a_mid, b, b_mid, differing), (a_mid, a_end, b_mid, b_end, differing),
                 (a, a_mid, b_mid, b_end, differing + 1), (a_mid, a_end, b, np.where(twice, b, b_mid), differing + 1)]
        *sides, differing = (np.concatenate(part) for part in zip(*below))
        nodes = np.stack(sides, axis=1)
        alive = (differing <= distance) & (nodes[:, 0] < nodes[:, 1]) & (nodes[:, 2] < nodes[:, 3])
        nodes, differing = nodes[alive], differing[alive]
        stack += [(level + 1, nodes[n:n + _CHUNK], differing[n:n + _CHUNK]) for n in range(0, len(nodes), _CHUNK)]
    return root


def _links(rows: pa.Table, width: int, distance: int) -> pa.RecordBatch:
    """(u, v) links that join the fingerprints of whole node pairs into their groups."""
    turn, depth, a, b = (rows[c].to_numpy() for c in _NODES)
    keys = rows["key"].to_numpy().view(np.uint64)
    other_side = (a != b) & (keys >> (64 - depth).astype(np.uint64) != a.view(np.uint64))
    new = np.any([np.diff(c, prepend=~c[:1]) != 0 for c in (turn, depth, a, b)], axis=0)
    order = np.lexsort((keys, other_side, np.cumsum(new)))
    keys, other_side, turn = keys[order], other_side[order], turn[order]
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(keys))
    middle = end - np.add.reduceat(other_side.astype(np.int64), start)
    alone = a[start] == b[start]
    pairs = np.stack([start, middle, np.where(alone, start, middle), end], axis=1)
    root = join_tries(keys, pairs[(end - start > 1) & (pairs[:, 2] < end) & (start < middle)], width, distance)
    linked = np.flatnonzero(root != np.arange(len(root)))

    def turned_back(places: np.ndarray) -> pa.Array:
        key, by = keys[places], turn[linked].astype(np.uint64)
        return pa.array((key >> by | np.where(by > 0, key << (np.uint64(64) - by) % np.uint64(64), np.uint64(0))).view(np.int64))

    return pa.RecordBatch.from_arrays([turned_back(linked), turned_back(root[linked])], ["u", "v"])


def near_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE, most: int = MOST_IN_TASK) -> DataFrame:
    """(u, v) links between distinct fingerprints `fp`, enough to connect all
    that chains of at most `distance` differing bits connect.

    A task joins whole node pairs of at most `most` fingerprints each and
    returns fewer links than it has fingerprints, however many pairs are near.
    """
    width, members = _blocks(prints, distance)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            if len(held) < _CHUNK:
                continue
            last = [held[c][-1].as_py() for c in _NODES]
            whole = int(np.any([held[c].to_numpy() != value for c, value in zip(_NODES, last)], axis=0).sum())
            if whole:  # the last node pair may go on in the next batch
                yield _links(held[:whole], width, distance)
                held = held[whole:]
        if held is not None and len(held):
            yield _links(held, width, distance)

    members = _bounded_pairs(members, distance, most)
    return members.repartition(*_NODES).sortWithinPartitions(*_NODES).mapInArrow(join, "u long, v long")


def group_by_fingerprint(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", distance: int = MAX_DISTANCE) -> DataFrame:
    """Every document's fingerprint and group of documents with near ones.

    One row per input row: `doc_id`, `fingerprint` (16 hex digits) and
    `component_id`, the smallest doc_id that links can reach.

    The fingerprint is the SimHash of the text's word triples, repeats
    included; letters A-Z count as small ones.  A text of one or two words is
    one shingle; a null text or one without words has fingerprint zero and is
    linked like any other.  Equal fingerprints are joined as one.  A null id is
    never the smallest; a group of such rows has a null component_id.  Other
    columns are not read; an empty table gives an empty result.
    """
    rows = saved(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text)).alias("fp")), "fingerprints")
    prints = saved(rows.groupBy("fp").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(prints.select("fp"), distance))
    placed = saved(prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
                   .withColumn("root", F.coalesce("root", "fp")), "fingerprint-groups")
    least = saved(placed.groupBy("root").agg(F.count("*").alias("members"), F.min("first").alias("component_id")),
                  "group-ids")
    named = saved(attach(placed.select("root", "fp", "n"), least, "root", "members").select("fp", "n", "component_id"),
                  "named-fingerprints")
    return attach(rows, named, "fp", "n").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, grouped by fingerprints that differ in at most two bits."""
    return group_by_fingerprint(table(spark, data_dir, "documents"))
