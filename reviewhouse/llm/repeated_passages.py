"""Remove long passages that occur more than once in a corpus, byte for byte, by sorting suffixes.

A window is any string of ``length`` bytes; every byte that a repeated window
covers goes. Sorting a suffix for each byte would multiply the corpus by the
window length, so suffixes start at anchors only:

1. Each window names as its anchor the byte, among its first ``SPREAD``, whose
   next eight bytes hash lowest. The choice depends on the window's content
   alone, so equal windows have equal anchors at equal places.
2. Anchors whose next bytes (the leading tokens that every window around them
   must share) occur once are dropped. Anchors with wholly equal surroundings
   are settled by counting, and one of them stands for all from then on.
3. The remaining suffixes are range-partitioned by their leading tokens, with
   splitters that Spark samples. Equal leading tokens never part, so no match
   crosses a boundary. Each bucket sorts its suffixes, and the texts before
   them read backwards, by multikey quicksort; common prefix lengths of
   neighbours then tell which windows around an anchor are equal.
4. Where very many different surroundings share their leading tokens, their
   windows are counted by digest instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.tables import partitions, written
from reviewhouse.llm.text_arrays import BYTE_CODES, mix, prefix_hashes, span_hashes, text_chunks

#: Bytes at a window's start among which its anchor lies, as a share of the window.
SPREAD = 0.75
#: Different surroundings with the same leading tokens that one task sorts.
LARGEST_GROUP = 20_000
#: Suffixes sorted at once, unless one group has more.
SORTED_AT_ONCE = 5_000


def window_anchors(content: np.ndarray, bounds: np.ndarray, length: int, spread: int) -> tuple[np.ndarray, ...]:
    """(row, anchor, first window start, last window start) of each run of windows with one anchor."""
    n = len(content)
    sizes = np.diff(bounds)
    rows = np.flatnonzero(sizes >= length)
    if not len(rows):
        return (np.zeros(0, np.int64),) * 4
    marks = np.zeros(n + 1, np.int8)
    np.add.at(marks, bounds[rows], 1)
    np.add.at(marks, bounds[rows] + sizes[rows] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(marks[:-1], dtype=np.int8))

    blocks = -(-(n + spread) // spread) + 1
    padded = np.zeros(blocks * spread + 16, np.uint8)
    padded[:n] = content
    grams = np.empty(blocks * spread, np.uint64)
    for k in range(8):
        part = grams[k::8]
        part[:] = np.frombuffer(padded, "<u8", len(part), k)
    low = np.uint64((1 << int(len(grams)).bit_length()) - 1)
    keys = (mix(grams) & ~low) | np.arange(len(grams), dtype=np.uint64)
    ahead = np.minimum.accumulate(keys.reshape(-1, spread), axis=1).ravel()
    behind = np.minimum.accumulate(keys.reshape(-1, spread)[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = (np.minimum(behind[starts], ahead[starts + spread - 1]) & low).astype(np.int64)

    new = np.append(True, (np.diff(anchors) != 0) | (np.diff(starts) != 1))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    anchors, low_start, high_start = anchors[first], starts[first], starts[last]
    return np.searchsorted(bounds, low_start, "right") - 1, anchors, low_start, high_start


def _anchors(length: int, spread: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row").to_numpy()
            for first, _, content, bounds in text_chunks(batch.column("text")):
                rows, at, low, high = window_anchors(content, bounds, length, spread)
                sums = prefix_hashes(BYTE_CODES[content])
                head = span_hashes(sums, at, at + length - spread + 1)
                around = mix(span_hashes(sums, low, high + length)
                             + ((at - low) * 1_000_003 + high - low).astype(np.uint64))
                base = bounds[rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first + rows]), pa.array((at - base).astype(np.int32)),
                     pa.array((low - base).astype(np.int32)), pa.array((high - base).astype(np.int32)),
                     pa.array(head.view(np.int64)), pa.array(around.view(np.int64))],
                    ["row", "at", "low", "high", "head", "around"])
    return find


def multikey_order(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort equally long byte rows, eight bytes a step, touching only rows still tied.

    Returns the order and the common prefix length of each row with the one before it.
    """
    rows, width = texts.shape
    padded = np.zeros((rows, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = texts
    tokens = padded.view(">u8").astype(np.uint64)
    order, tie, open_ = np.arange(rows), np.zeros(rows, np.int64), np.arange(rows)
    for depth in range(tokens.shape[1]):
        if not len(open_):
            break
        key = tokens[order[open_], depth]
        step = np.lexsort((key, tie[open_]))
        order[open_], key = order[open_][step], key[step]
        new = np.append(True, (np.diff(tie[open_]) != 0) | (key[1:] != key[:-1]))
        firsts = np.flatnonzero(new)
        sizes = np.diff(np.append(firsts, len(open_)))
        tie[open_] = np.repeat(open_[firsts], sizes)
        open_ = open_[np.repeat(sizes > 1, sizes)]
    differ = texts[order[1:]] != texts[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, np.append(0, common)


def repeated_windows(pieces: list[bytes], lead: np.ndarray, runs: np.ndarray, length: int, spread: int) -> np.ndarray:
    """For each surrounding (its anchor at ``lead``) which of its ``runs + 1`` windows occur in another one.

    Entry [i, o] tells of the window that starts ``o`` bytes before the anchor.
    """
    m = len(pieces)
    after, before = np.zeros((m, length), np.uint8), np.zeros((m, spread - 1), np.uint8)
    for i, piece in enumerate(pieces):
        row, at = np.frombuffer(piece, np.uint8), lead[i]
        after[i, :len(row) - at] = row[at:at + length]
        before[i, :at] = row[:at][::-1]
    places = np.arange(m)
    order_a, common_a = multikey_order(after)
    order_b, common_b = multikey_order(before)
    rank_a, rank_b = np.empty(m, np.int64), np.empty(m, np.int64)
    rank_a[order_a], rank_b[order_b] = places, places
    # The longest match with either neighbour bounds what a text shares with any other.
    most_a = np.maximum(common_a, np.append(common_a[1:], 0))[rank_a]
    most_b = np.maximum(common_b, np.append(common_b[1:], 0))[rank_b]
    found = np.zeros((m, spread), bool)
    for back in range(spread):
        able = np.flatnonzero((lead - runs <= back) & (back <= lead) & (most_a >= length - back) & (most_b >= back))
        if len(able) < 2:
            continue
        group = (np.cumsum(common_a < length - back)[rank_a[able]] * (m + 1)
                 + np.cumsum(common_b < back)[rank_b[able]])
        _, where, count = np.unique(group, return_inverse=True, return_counts=True)
        found[able, back] = count[where] > 1
    return found


def _sorted_matches(length: int, spread: int):
    def settle(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        row, at, low, high = (table.column(c).to_numpy() for c in ("row", "at", "low", "high"))
        found = repeated_windows([x.as_py() for x in table.column("piece")], at - low, high - low, length, spread)
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        i, nearest = np.nonzero(edges == 1)
        _, past = np.nonzero(edges == -1)
        return pa.RecordBatch.from_arrays(
            [pa.array(row[i]), pa.array((at[i] - past + 1).astype(np.int32)),
             pa.array((at[i] - nearest + length).astype(np.int32))], ["row", "from", "to"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            heads = batch.column("head").to_numpy()
            cuts = np.flatnonzero(np.diff(heads)) + 1
            if held and len(heads) and held[-1].column("head")[-1].as_py() != heads[0]:
                cuts = np.append(0, cuts)
            start = 0
            for cut in cuts:
                if rows + cut - start >= SORTED_AT_ONCE:
                    yield settle([*held, batch.slice(start, cut - start)])
                    held, rows, start = [], 0, cut
            if start < batch.num_rows:
                held.append(batch.slice(start))
                rows += batch.num_rows - start
        if held:
            yield settle(held)
    return match


def _window_digests(length: int):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, heads, lows = (batch.column(c).to_numpy() for c in ("row", "head", "low"))
            for first, end, content, bounds in text_chunks(batch.column("piece")):
                sums = prefix_hashes(BYTE_CODES[content])
                counts = np.diff(bounds) - length + 1
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = np.repeat(bounds[:-1], counts) + within
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(rows[first:end], counts)), pa.array(np.repeat(heads[first:end], counts)),
                     pa.array((np.repeat(lows[first:end], counts) + within).astype(np.int32)),
                     pa.array(span_hashes(sums, starts, starts + length).view(np.int64))],
                    ["row", "head", "from", "window"])
    return digest


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, kept, spans = [], [], []
        found = batch.column("spans")
        for first, end, content, bounds in text_chunks(batch.column("text")):
            for i in range(first, end):
                text = content[bounds[i - first]:bounds[i - first + 1]]
                sizes.append(len(text))
                merged: list[dict[str, int]] = []
                for span in sorted((x["from"], x["to"]) for x in found[i].as_py() or ()):
                    if merged and span[0] <= merged[-1]["to"]:
                        merged[-1]["to"] = max(merged[-1]["to"], span[1])
                    else:
                        merged.append({"from": span[0], "to": span[1]})
                spans.append(merged)
                stay = np.ones(len(text), bool)
                for span in merged:
                    stay[span["from"]:span["to"]] = False
                kept.append(text[stay].tobytes() if merged else text.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = 400, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for each row of ``docs(doc_id, text)``.

    Texts are UTF-8 bytes, null as empty. ``removed`` lists the maximal runs
    of bytes (``from`` inclusive, ``to`` exclusive) that strings of ``length``
    bytes cover which also start anywhere else, in the same text or another;
    ``kept`` joins the remaining bytes. Rows may repeat or lack a ``doc_id``:
    each row is a text of its own, so a repeated long row loses everything.
    ``length`` is at least 32. Other columns are ignored.
    """
    if length < 32:
        raise ValueError("length must be at least 32 bytes")
    spread = int(length * SPREAD)
    docs = docs.select("doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    anchors = docs.select("row", "text").mapInArrow(
        _anchors(length, spread), "row long, at int, low int, high int, head long, around long")
    # Most anchors end here; finding them again costs less than keeping them.
    often = anchors.groupBy("head").agg(F.count("*").alias("n")).where("n > 1").select("head")
    shared = written(anchors.join(often, "head"), "anchors")
    around = shared.groupBy("head", "around").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "at")).alias("first"))
    heads = around.groupBy("head").agg(F.count("*").alias("different"))
    marked = written(shared.join(around, ["head", "around"]).join(heads, "head"), "anchors")
    counted = marked.where("copies > 1").select("row", F.col("low").alias("from"),
                                                (F.col("high") + length).alias("to"))
    unsettled = marked.where((F.col("different") > 1) & (F.struct("row", "at") == F.col("first")))
    pieces = (docs.join(unsettled.select("row", "head", "at", "low", "high", "different"), "row")
              .withColumn("bytes", F.col("text").cast("binary"))
              .select("row", "head", "at", "low", "high", "different",
                      F.expr(f"substring(bytes, low + 1, high - low + {length})").alias("piece"),
                      F.expr(f"substring(bytes, at + 1, {length - spread + 1})").alias("leading")))
    matched = (pieces.where(F.col("different") <= largest_group)
               .repartitionByRange(partitions(docs), "leading").sortWithinPartitions("leading", "head")
               .select("row", "head", "at", "low", "high", "piece")
               .mapInArrow(_sorted_matches(length, spread), "row long, from int, to int"))
    windows = (pieces.where(F.col("different") > largest_group).select("row", "head", "low", "piece")
               .mapInArrow(_window_digests(length), "row long, head long, from int, window long"))
    common = windows.groupBy("head", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    crowded = windows.join(common, ["head", "window"]).select("row", "from", (F.col("from") + length).alias("to"))
    spans = (counted.union(matched).union(crowded).distinct()
             .groupBy("row").agg(F.collect_list(F.struct("from", "to")).alias("spans")))
    return docs.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, removed array<struct<from:int,to:int>>, kept binary")
