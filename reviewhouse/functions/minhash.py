"""MinHash band keys for shingle sets, computed with numpy inside Arrow batches.

A shingle set is an array of 64-bit shingle hashes. Its signature takes, for
each of ``bands * rows`` hash functions of the multiply-shift family, the
minimum over the set; each band of ``rows`` minima is folded into one 64-bit
key. Two sets with Jaccard index ``s`` share at least one band key with
probability ``1 - (1 - s**rows)**bands``.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Sets hashed together, few enough for the processor's cache.
SETS_AT_ONCE = 256


def _parameters(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    salts = rng.integers(0, 2**63 - 1, size=count, dtype=np.int64).astype(np.uint64)
    multipliers = (rng.integers(0, 2**63 - 1, size=count, dtype=np.int64).astype(np.uint64) * np.uint64(2)
                   + np.uint64(1))
    return salts, multipliers


def band_keys_of(hashes: np.ndarray, starts: np.ndarray, bands: int, rows: int, seed: int) -> np.ndarray:
    """Band keys (int64), a row for each shingle set; set ``i`` has the ``hashes`` from ``starts[i]`` to the next start."""
    h = np.asarray(hashes, dtype=np.int64).view(np.uint64)
    keys = np.zeros((len(starts), bands), dtype=np.uint64)
    for at, (salt, multiplier) in enumerate(zip(*_parameters(bands * rows, seed), strict=True)):
        least = np.minimum.reduceat(((h ^ salt) * multiplier) >> np.uint64(16), starts)
        keys[:, at // rows] = (keys[:, at // rows] * _GOLDEN) ^ least
    return (keys * _GOLDEN + np.arange(bands, dtype=np.uint64)).view(np.int64)


def band_keys(shingle_hashes: Column, bands: int = 20, rows: int = 5, seed: int = 17) -> Column:
    """Column of ``bands`` MinHash band keys for an ``array<bigint>`` column of shingle hashes, none of them empty.

    The hashing code travels with the task, so executors need no copy of
    this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def keys(sets: pa.Array) -> pa.Array:
        hashes, sizes = sets.flatten().to_numpy(), sets.value_lengths().to_numpy()
        ends = np.cumsum(sizes)
        found = [np.zeros(0, np.int64)]
        for first in range(0, len(sizes), SETS_AT_ONCE):
            last = min(first + SETS_AT_ONCE, len(sizes)) - 1
            low = ends[first] - sizes[first]
            starts = ends[first:last + 1] - sizes[first:last + 1] - low
            found.append(band_keys_of(hashes[low:ends[last]], starts, bands, rows, seed).ravel())
        return pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * bands, np.concatenate(found))

    return keys(shingle_hashes)
