"""Text columns of Arrow batches as flat byte arrays, and 64-bit hashes of the words in them.

Tasks that look at every word or byte work on whole arrays instead of Python
strings. A batch is cut into chunks of a few megabytes between documents, so a
task's memory follows the longest text, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (wraps around)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: One 64-bit code per byte; A-Z share the codes of a-z.
_LOWER = np.arange(256)
_LOWER[65:91] += 32
WORD_CODES = mix(_LOWER.astype(np.uint64) + np.uint64(_BASE))
BYTE_CODES = mix(np.arange(256).astype(np.uint64) + np.uint64(_BASE))
#: Bytes that make up words: all but space and 0x09-0x0D.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False
#: Bytes that make up terms: ASCII letters and digits, and everything beyond ASCII.
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[48:58] = TERM_BYTES[65:91] = TERM_BYTES[97:123] = TERM_BYTES[128:] = True

_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def powers(n: int, sign: int = 1) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse."""
    if len(_powers[sign]) < n:
        factors = np.full(n, _BASE if sign > 0 else _INVERSE, np.uint64)
        factors[0] = 1
        _powers[sign] = np.cumprod(factors)
    return _powers[sign][:n]


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, end row, UTF-8 bytes, row bounds) pieces; null counts as empty."""
    if len(texts) == 0:
        return
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    content = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + chunk_bytes, "right")) - 1)
        yield first, end, content[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Running polynomial hash; see :func:`span_hashes`."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end): equal content gives equal hashes wherever it stands."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), -1)[starts])


def word_spans(content: np.ndarray, bounds: np.ndarray,
               letters: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row numbers of the runs of ``letters``, which by default are all bytes but white space."""
    inside = letters[content]
    breaks = bounds[1:-1]
    breaks = breaks[(breaks > 0) & (breaks < len(content))]
    joined = np.zeros(len(content) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[breaks] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def word_hashes(content: np.ndarray, bounds: np.ndarray,
                letters: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """(row number, hash) of each word in order, A-Z read as a-z."""
    starts, ends, rows = word_spans(content, bounds, letters)
    return rows, span_hashes(prefix_hashes(WORD_CODES[content]), starts, ends)
