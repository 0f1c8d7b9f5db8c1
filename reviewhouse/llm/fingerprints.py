"""Fingerprint texts by winnowing, to find shared passages and edited copies.

Every run of ``GRAM`` bytes is hashed; of each ``WINDOW`` neighbouring hashes
the smallest is kept, the rightmost of equals, with its position. Texts that
share ``GRAM + WINDOW - 1`` bytes share a kept hash wherever the passage stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.text_arrays import BYTE_CODES, prefix_hashes, span_hashes, text_chunks

GRAM = 12
WINDOW = 24


def winnow(content: np.ndarray, bounds: np.ndarray, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """(row, hash, position) of the kept grams; a text shorter than a gram is one gram, an empty one has none."""
    sizes = np.diff(bounds)
    sums = prefix_hashes(BYTE_CODES[content])
    n = len(content)
    starts = np.arange(n)
    hashes = span_hashes(sums, starts, np.minimum(starts + gram, n)) >> np.uint64(32)
    blocks = -(-(n + window) // window) + 1
    keys = np.full(blocks * window, np.uint64(2 ** 64 - 1))
    keys[:n] = (hashes << np.uint64(32)) | (n - starts).astype(np.uint64)  # of equal hashes the rightmost is smallest
    ahead = np.minimum.accumulate(keys.reshape(-1, window), axis=1).ravel()
    behind = np.minimum.accumulate(keys.reshape(-1, window)[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[window - 1:window - 1 + n])
    row = np.repeat(np.arange(len(sizes)), sizes)
    full = starts + gram + window - 1 <= bounds[row + 1]
    kept_row, kept = row[full], least[full]
    few = np.flatnonzero((sizes > 0) & (sizes < gram + window - 1))
    if len(few):
        ends = np.maximum(bounds[few] + 1, bounds[few + 1] - gram + 1)
        single = [keys[a:b].min() if size >= gram else (span_hashes(sums, np.array([a]), np.array([z]))[0] >> np.uint64(32))
                  << np.uint64(32) | np.uint64(n - a)
                  for a, b, z, size in zip(bounds[few], ends, bounds[few + 1], sizes[few], strict=True)]
        kept_row, kept = np.append(kept_row, few), np.append(kept, np.array(single, np.uint64))
        order = np.argsort(kept_row, kind="stable")
        kept_row, kept = kept_row[order], kept[order]
    new = np.append(True, (kept[1:] != kept[:-1]) | (kept_row[1:] != kept_row[:-1]))[:len(kept)]
    kept_row, kept = kept_row[new], kept[new]
    position = n - (kept & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return kept_row, (kept >> np.uint64(32)).astype(np.uint32).view(np.int32), position - bounds[kept_row]


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """For each text column of ``columns`` add, under its given name, an array of ``hash, position``.

    Null and empty texts get an empty array. Equal texts get equal arrays.
    """
    names = list(columns.items())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = []
            for source, _ in names:
                parts = []
                for first, end, content, bounds in text_chunks(batch.column(source)):
                    rows, hashes, positions = winnow(content, bounds)
                    cuts = np.searchsorted(rows, np.arange(end - first + 1)).astype(np.int32)
                    parts.append(pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(
                        [pa.array(hashes), pa.array(positions.astype(np.int32))], ["hash", "position"])))
                kind = pa.list_(pa.struct([("hash", pa.int32()), ("position", pa.int32())]))
                added.append(pa.concat_arrays(parts) if parts else pa.array([], kind))
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *(x for _, x in names)])
    schema = docs.select("*", *[F.array().cast("array<struct<hash:int,position:int>>").alias(x) for _, x in names]).schema
    return docs.mapInArrow(add, schema)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint's hashes in order, eight hexadecimal digits each."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x["hash"].bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have; 1 for two empty ones."""
    of = lambda x: F.transform(x, lambda y: y["hash"])
    either = F.size(F.array_union(of(a), of(b)))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(of(a), of(b))) / either)
