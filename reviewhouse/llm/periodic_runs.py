"""Find stretches of words that repeat periodically, by way of a grammar of each text, and collapse them.

A text becomes a grammar by Re-Pair: pairs of neighbouring symbols that occur
again in the text are replaced by new symbols, the most frequent ones first.
Pairs that can't get in each other's way are replaced in one round, and texts
without a repeated pair are folded two by two, until each is one symbol. Every
run of a text lies inside some symbol and crosses the boundary between its two
halves. So each distinct symbol is searched once, across that boundary only;
what it holds is then carried to all places where the symbol stands, and
pieces of longer runs are dropped.

All texts of a chunk are worked on together as arrays of word numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewhouse.llm.text_arrays import BYTE_CODES, mix, prefix_hashes, span_hashes, text_chunks, word_spans

#: A run repeats its period at least so often, and has at least so many words.
REPEATS, WORDS = 4, 6
_PRIMES = (2_147_483_647, 2_147_483_629)
_BASES = (1_103_515_245, 1_664_525_013)


class Equality:
    """Tells whether stretches of words are equal, by two polynomial hashes modulo primes."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        codes = mix(words.astype(np.uint64) + np.uint64(1))
        for prime, base in zip(_PRIMES, _BASES, strict=True):
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.append(powers, powers * (int(powers[-1]) * base % prime) % prime)
            terms = (codes % np.uint64(prime)).astype(np.int64) * powers[:len(words)] % prime
            self.sums.append(np.append(0, np.cumsum(terms) % prime))
            self.powers.append(powers)

    def shifted(self, start: np.ndarray, length: np.ndarray, by: np.ndarray) -> np.ndarray:
        """Whether the words [start, start + length) equal those ``by`` places further on."""
        same = np.ones(len(start), bool)
        for prime, sums, powers in zip(_PRIMES, self.sums, self.powers, strict=True):
            here = (sums[start + length] - sums[start]) % prime * powers[by] % prime
            there = (sums[start + by + length] - sums[start + by]) % prime
            same &= here == there
        return same

    def extent(self, start: np.ndarray, most: np.ndarray, by: np.ndarray, backwards: bool) -> np.ndarray:
        """How many words from ``start`` on, or before it, equal those ``by`` places further on; at most ``most``."""
        found = np.zeros(len(start), np.int64)
        for step in 1 << np.arange(int(most.max(initial=0)).bit_length())[::-1]:
            rows = np.flatnonzero(found + step <= most)
            at = start[rows] - found[rows] - step if backwards else start[rows] + found[rows]
            found[rows[self.shifted(at, np.full(len(rows), step), by[rows])]] += step
        return found


def _across_boundary(words: np.ndarray, equality: Equality, start: np.ndarray, left: np.ndarray,
                     size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(symbol, start, end, period) of the runs in each symbol that cross the boundary after its ``left`` words."""
    tries = np.where(size >= WORDS, size // REPEATS, 0)
    symbol = np.repeat(np.arange(len(start)), tries)
    period = np.arange(len(symbol)) - np.repeat(np.cumsum(tries) - tries, tries) + 1
    found = []
    # Two whole periods of such a run stand on one side of the boundary.
    for after in (False, True):
        room = (size - left if after else left)[symbol] >= 2 * period
        s, q = symbol[room], period[room]
        two = (start + left)[s] - (0 if after else 2 * q)
        near = two if after else two + q - 1
        likely = words[near] == words[near + q]
        s, q, two = s[likely], q[likely], two[likely]
        periodic = equality.shifted(two, q, q)
        s, q, two = s[periodic], q[periodic], two[periodic]
        first = two - equality.extent(two, two - start[s], q, backwards=True)
        end = two + 2 * q + equality.extent(two + q, (start + size)[s] - two - 2 * q, q, backwards=False)
        long = end - first >= np.maximum(WORDS, REPEATS * q)
        found.append((s[long], first[long], end[long], q[long]))
    symbol, first, end, period = (np.concatenate(column) for column in zip(*found, strict=True))
    # A multiple of the smallest period gives the same stretch again.
    order = np.lexsort((period, end, first, symbol))
    symbol, first, end, period = symbol[order], first[order], end[order], period[order]
    new = np.ones(len(order), bool)
    new[1:] = (symbol[1:] != symbol[:-1]) | (first[1:] != first[:-1]) | (end[1:] != end[:-1])
    return symbol[new], first[new], end[new], period[new]


def _chosen_pairs(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Left positions of the pairs to replace in this round, and a number for each distinct pair.

    ``symbols`` of different texts differ. Of overlapping pairs the one that
    occurs most often is taken; a text without a repeated pair gives every
    second pair.
    """
    inside = np.flatnonzero(text[1:] == text[:-1])
    _, pair, counts = np.unique(symbols[inside] * (int(symbols.max()) + 1) + symbols[inside + 1],
                                return_inverse=True, return_counts=True)
    rank = np.zeros(len(symbols) + 1, np.int64)
    # Ties go to a scattered order of the pairs, so that many of them can be replaced at once.
    scattered = (mix(np.arange(len(counts)).astype(np.uint64)) >> np.uint64(34)).astype(np.int64)
    rank[inside] = (np.where(counts > 1, counts, 0) * (1 << 30) + np.where(counts > 1, scattered, 0))[pair]
    repeats = np.zeros(int(text[-1]) + 1, bool)
    repeats[text[np.flatnonzero(rank[:-1])]] = True
    position = np.arange(len(symbols))
    before = np.append(0, rank[:-2])
    wanted = (rank[:-1] > 0) & (rank[:-1] >= before) & (rank[:-1] >= rank[1:])
    first_of_text = np.append(True, text[1:] != text[:-1])
    joined = np.zeros(len(symbols), bool)
    joined[inside] = True
    wanted |= joined & ~repeats[text]
    # Wanted pairs that overlap are equal, or belong to a text that is folded: take every second one.
    opens = wanted & (first_of_text | ~np.append(False, wanted[:-1]))
    begin = np.maximum.accumulate(np.where(opens, position, 0))
    taken = np.flatnonzero(wanted & ((position - begin) % 2 == 0))
    number = np.zeros(len(symbols), np.int64)
    number[inside] = pair
    return taken, number[taken]


def word_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs in ``words``, sorted by start and period; none crosses two texts.

    ``text`` numbers the text of each word, in ascending order; equal words
    of different texts have different numbers.
    """
    nothing = np.zeros(0, np.int64)
    if not len(words):
        return nothing, nothing, nothing
    equality = Equality(words)
    symbols, at, size = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), np.int64)
    found = []
    while True:
        # Texts that are one symbol are done.
        several = np.zeros(len(symbols), bool)
        several[1:] = text[1:] == text[:-1]
        several[:-1] |= several[1:]
        symbols, at, size, text = symbols[several], at[several], size[several], text[several]
        if not len(symbols):
            break
        taken, pair = _chosen_pairs(symbols, text)
        _, one, pair = np.unique(pair, return_index=True, return_inverse=True)
        whole = size[taken] + size[taken + 1]
        start = at[taken[one]]
        symbol, first, end, period = _across_boundary(words, equality, start, size[taken[one]], whole[one])
        # Carry each symbol's runs to all its places.
        order = np.argsort(pair, kind="stable")
        places = np.searchsorted(pair[order], np.arange(len(one) + 1))
        times = np.diff(places)[symbol]
        run = np.repeat(np.arange(len(symbol)), times)
        nth = np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
        shift = at[taken[order[places[symbol[run]] + nth]]] - start[symbol[run]]
        found.append((first[run] + shift, end[run] + shift, period[run]))
        symbols[taken], size[taken] = int(symbols.max()) + 1 + pair, whole
        left = np.ones(len(symbols), bool)
        left[taken + 1] = False
        symbols, at, size, text = symbols[left], at[left], size[left], text[left]
    if not found:
        return nothing, nothing, nothing
    start, end, period = (np.concatenate(column) for column in zip(*found, strict=True))
    # Within a period, a piece of a run ends no later than a stretch that starts no later.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (len(words) + 1))
    whole = np.append(True, reach[1:] > reach[:-1])[:len(start)]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every row of ``docs(text, ...)`` with ``n_words``, its ``runs`` and the text without their repetitions.

    A run is a stretch of words with a smallest period of q words, at least
    4 q and at least 6 words long, that can't be made longer. ``runs`` lists
    (start, length, period) by start and period, in words from 0.
    ``collapsed`` keeps the first q words of each run and joins all words by
    one space; a word goes if any run calls it a repetition. Null and blank
    texts have no words and an empty ``collapsed``. Existing columns of these
    names are replaced.
    """
    docs = docs.drop("n_words", "runs", "collapsed")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, content, bounds in text_chunks(batch.column("text")):
                starts, ends, text = word_spans(content, bounds)
                words = span_hashes(prefix_hashes(BYTE_CODES[content]), starts, ends) ^ mix(text.astype(np.uint64))
                start, stop, period = word_runs(np.unique(words, return_inverse=True)[1], text)
                edges = np.searchsorted(text, np.arange(end - first + 1))
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, stop, -1)
                kept = np.cumsum(change[:-1]) == 0
                collapsed = []
                for row in range(end - first):
                    own = content[bounds[row]:bounds[row + 1]].tobytes().split()
                    stays = kept[edges[row]:edges[row + 1]]
                    collapsed.append(b" ".join(own if stays.all() else compress(own, stays)))
                cuts = np.searchsorted(start, edges)
                cuts[-1] = len(start)
                from_zero = start - edges[text[start]] if len(start) else start
                runs = pa.StructArray.from_arrays([pa.array(from_zero), pa.array(stop - start), pa.array(period)],
                                                  ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [*(column[first:end] for column in batch.columns), pa.array(np.diff(edges)),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs),
                     pa.array(collapsed, pa.binary()).cast(pa.string())],
                    [*batch.schema.names, "n_words", "runs", "collapsed"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    added = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.mapInArrow(find, f"{fields}, {added}")
