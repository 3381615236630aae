"""Hashed sets of word shingles and their one-permutation signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.llm.bytes_of import byte_slices, mix

SHINGLE_WORDS = 5
#: Bands and rows a band.  A pair of similarity 0.85 shares a band of 8 rows
#: with probability 0.27, and misses all 40 bands with probability 3e-6.
BANDS, ROWS = 40, 8
BINS = BANDS * ROWS

_rng = np.random.default_rng(20230117)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _rng.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_ROW = _rng.integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)
_BAND = _rng.integers(1, 1 << 63, BANDS, dtype=np.uint64)
_BIN_START = (np.arange(BINS, dtype=np.float64) / BINS * 2.0**64).astype(np.uint64)
#: Where an empty bin looks for a value: its own fixed random order of bins.
_DONORS = _rng.integers(0, BINS, (64, BINS))
#: The rest of that order, for the bins of short texts that meet none filled so far.
_LATER = _rng.random((BINS, BINS))


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word (A-Z lower-cased) and where each text's words begin."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = space[:-1]
    fresh[offsets] = True  # words never cross texts
    starts = np.flatnonzero(fresh[:-1] & ~space)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lower = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    place = np.arange(len(data))
    word_start = np.zeros(len(data), np.int64)
    word_start[starts] = starts
    place = place - np.maximum.accumulate(word_start)
    powers = np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    value = np.where(space, np.uint64(0), _BYTE[lower] * powers[place])
    return mix(np.add.reduceat(value, starts)), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes.  A text of fewer than
    `size` words has its whole word sequence as its one shingle; a text
    without words has none."""
    for data, offsets in byte_slices(texts):
        words, bounds = _word_hashes(data, offsets)
        n = len(words) - size + 1
        rolled = np.zeros(max(n, 0), np.uint64)
        for k in range(size if n > 0 else 0):
            rolled += words[k:k + n] * _PLACE[k]
        rolled = mix(rolled)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= size:
                yield np.unique(rolled[a:b - size + 1])
            elif b > a:
                whole = np.sum(words[a:b] * _PLACE[:b - a], dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One-permutation hashing: the hash range is cut into bins, each bin keeps
    its smallest shingle, an empty bin copies the first filled bin of its own
    random order (optimal densification), and each band hashes its bins."""
    at = np.searchsorted(shingles, _BIN_START)
    filled = np.append(at[1:], len(shingles)) > at
    donor = np.arange(BINS)
    for tries in _DONORS:
        empty = ~filled[donor]
        if not empty.any():
            break
        donor = np.where(empty, tries, donor)
    empty = np.flatnonzero(~filled[donor])
    if len(empty):
        full = np.flatnonzero(filled)
        donor[empty] = full[_LATER[np.ix_(empty, full)].argmin(axis=1)]
    values = shingles[at[donor]].reshape(BANDS, ROWS)
    return mix((mix(values) * _ROW).sum(axis=1, dtype=np.uint64) ^ _BAND)


@F.arrow_udf(T.StructType([T.StructField("n", T.LongType()), T.StructField("key", T.LongType()),
                           T.StructField("bands", T.ArrayType(T.LongType()))]))
def sketch(texts: pa.Array) -> pa.Array:
    """Set size, a key that equal sets share, and the band keys, per text."""
    sizes, keys, bands, ends = [], [], [], [0]
    for found in shingle_sets(texts):
        sizes.append(len(found))
        keys.append(mix(np.array([found.sum(dtype=np.uint64) + np.uint64(len(found))]))[0])
        if len(found):
            bands.append(band_keys(found))
        ends.append(ends[-1] + (BANDS if len(found) else 0))
    flat = np.concatenate(bands).view(np.int64) if bands else np.zeros(0, np.int64)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64)),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
        ["n", "key", "bands"])


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingle_set(texts: pa.Array) -> pa.Array:
    """The whole set of shingle hashes, for exact comparison."""
    found = list(shingle_sets(texts))
    ends = np.cumsum([0, *map(len, found)])
    flat = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
