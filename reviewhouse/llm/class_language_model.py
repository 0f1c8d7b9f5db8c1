"""Score texts with a class-based bigram language model whose word classes are learned by exchange.

The probability of a word is that of its class after the previous word's
class, times that of the word within its class. Words belong to the class that
makes the training text likeliest (exchange clustering): each round counts, for
every word, the classes on its left and right, and moves it to the best class,
until the training text gets no likelier.

The corpus is tokenised once into blocks, each with its own small vocabulary
and texts as numbers in it. A word's exact count is summed over blocks and sent
back to the blocks that hold the word, so no task or driver sees the whole
vocabulary, and a frequent word costs one entry per block. A task holds a few
blocks at a time, however many it goes through. Classes hang on
``SLOTS`` hashed places, a table of fixed size that tasks can hold.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.tables import partitions, written
from reviewhouse.llm.text_arrays import text_chunks, word_hashes

CLASSES = 64
SLOTS = 1 << 22
#: Words whose classes one task chooses at a time.
SLOT_RANGE = 1 << 16
BLOCK_TOKENS = 1_500_000
#: Blocks take megabytes each, so tasks read and pass on only this many rows at a time.
ROWS_AT_ONCE = 4
#: Exchange ends when a round adds less than this to the mean log-likelihood of a training token.
SETTLED = 1e-3
#: The token after the last word of each text; also what stands before the first.
END = np.uint64(0x5851F42D4C957F2D)

_BLOCK = ("block long, doc_ids array<long>, held_out array<boolean>, lengths binary, words binary, tokens binary, "
          "counts binary")


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, held, lengths, tokens, size = [], [], [], [], 0

    def block() -> pa.RecordBatch:
        sizes, all_tokens = np.concatenate(lengths), np.concatenate(tokens)
        words, numbers = np.unique(all_tokens, return_inverse=True)
        out = pa.concat_arrays(held)
        train = ~np.repeat(out.to_numpy(zero_copy_only=False), sizes)
        counts = np.bincount(numbers[train], minlength=len(words))
        one = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [pa.array([secrets.randbits(63)]), one(pa.concat_arrays(ids), pa.int64()), one(out, pa.bool_()),
             pa.array([sizes.astype(np.int32).tobytes()]), pa.array([words.tobytes()]),
             pa.array([numbers.astype(np.uint32).tobytes()]), pa.array([counts.astype(np.uint32).tobytes()])],
            ["block", "doc_ids", "held_out", "lengths", "words", "tokens", "counts"])

    for batch in batches:
        for first, end, content, bounds in text_chunks(batch.column("text")):
            rows, hashes = word_hashes(content, bounds)
            sizes = np.bincount(rows, minlength=end - first) + 1
            found = np.full(len(hashes) + end - first, END, np.uint64)
            found[np.arange(len(hashes)) + rows] = hashes
            ids.append(batch.column("doc_id").slice(first, end - first))
            held.append(batch.column("held_out").slice(first, end - first))
            lengths.append(sizes)
            tokens.append(found)
            size += len(found)
            if size >= BLOCK_TOKENS:
                yield block()
                ids, held, lengths, tokens, size = [], [], [], [], 0
    if size:
        yield block()


class _Block:
    """One block's arrays; ``before`` holds the word number on the left of each token."""

    def __init__(self, batch: pa.RecordBatch, i: int):
        read = lambda name, kind: np.frombuffer(batch.column(name)[i].as_buffer(), kind)
        self.lengths, self.words = read("lengths", np.int32), read("words", np.uint64)
        self.tokens = read("tokens", np.uint32)
        self.counts = read("counts", np.uint32) if "counts" in batch.schema.names else None
        self.held_out = batch.column("held_out")[i].values.to_numpy(zero_copy_only=False)
        end = np.searchsorted(self.words, END)
        self.before = np.append(np.uint32(end), self.tokens[:-1])
        self.train = ~np.repeat(self.held_out, self.lengths)
        self.slots = (self.words % np.uint64(SLOTS)).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, _Block]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch, i, _Block(batch, i)


def _transitions(blocks: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each class in training texts: a table of fixed size."""
    shared = blocks.sparkSession.sparkContext.broadcast(classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for _, _, b in _blocks(batches):
            own = shared.value[b.slots].astype(np.int64)
            pairs = own[b.before[b.train]] * CLASSES + own[b.tokens[b.train]]
            total += np.bincount(pairs, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["pair", "n"])

    table = np.zeros(CLASSES * CLASSES)
    for row in blocks.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        table[row["pair"]] = row["n"]
    return table.reshape(CLASSES, CLASSES)


def _likelihood(transitions: np.ndarray) -> float:
    """Mean log-likelihood of a training token, but for a part that doesn't depend on the classes."""
    weigh = lambda counts: float((counts * np.log(np.maximum(counts, 1))).sum())
    return (weigh(transitions) - weigh(transitions.sum(axis=0)) - weigh(transitions.sum(axis=1))) / max(transitions.sum(), 1)


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unpacked(value: pa.Scalar, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(value.as_buffer(), 4 * n, codec="zstd"), np.uint32)


def _neighbours(classes):
    """Per range of slots: (slot and neighbour class, count), left neighbours first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, b in _blocks(batches):
            own = classes.value[b.slots].astype(np.uint32)
            slot = b.slots.astype(np.uint32) * np.uint32(2 * CLASSES)
            now, left = b.tokens[b.train], b.before[b.train]
            keys = np.sort(np.concatenate((slot[now] + own[left], slot[left] + np.uint32(CLASSES) + own[now])))
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
            counts, keys = np.diff(np.append(first, len(keys))).astype(np.uint32), keys[first]
            cuts = np.searchsorted(keys, np.arange(0, SLOTS + 1, SLOT_RANGE, dtype=np.uint64) * (2 * CLASSES))
            part = np.flatnonzero(np.diff(cuts))
            steps = lambda x: np.diff(x, prepend=np.uint32(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype(np.int32)), pa.array((cuts[part + 1] - cuts[part]).astype(np.int32)),
                 pa.array([_packed(steps(keys[cuts[p]:cuts[p + 1]])) for p in part], pa.binary()),
                 pa.array([_packed(counts[cuts[p]:cuts[p + 1]]) for p in part], pa.binary())],
                ["part", "n", "steps", "counts"])
    return count


def _exchange(transitions: np.ndarray | None):
    """Choose the best class for each slot of a range, given how its words' neighbours are classed."""
    def choose(part: int, around: np.ndarray) -> pa.RecordBatch:
        around = around.reshape(SLOT_RANGE, 2 * CLASSES)
        if transitions is None:  # first round: named after the typical frequent neighbour; class 0 has the others
            near = around[:, :CLASSES] + around[:, CLASSES:]
            best = np.where(near[:, 1:].any(axis=1), near[:, 1:].argmax(axis=1) + 1, 0)
        else:
            smooth = transitions + 0.1
            after = np.log(smooth / smooth.sum(axis=1, keepdims=True))
            gain = around @ np.concatenate((after, after.T)).astype(np.float32)
            gain -= around[:, :CLASSES].sum(axis=1, keepdims=True) * np.log(smooth.sum(axis=0)).astype(np.float32)
            best = gain.argmax(axis=1)
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([best.astype(np.uint8).tobytes()])], ["part", "classes"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, around = None, None
        for batch in batches:
            for i, now in enumerate(batch.column("part").to_pylist()):
                if now != part:
                    if part is not None:
                        yield choose(part, around)
                    part, around = now, np.zeros(SLOT_RANGE * 2 * CLASSES, np.float32)
                n = batch.column("n")[i].as_py()
                keys = np.cumsum(_unpacked(batch.column("steps")[i], n), dtype=np.int64)
                around[keys - now * SLOT_RANGE * 2 * CLASSES] += _unpacked(batch.column("counts")[i], n)
        if part is not None:
            yield choose(part, around)
    return assign


def _exchanged(blocks: DataFrame, classes: np.ndarray, transitions: np.ndarray | None) -> np.ndarray:
    """The classes after one round."""
    shared = blocks.sparkSession.sparkContext.broadcast(classes)
    better = (blocks.mapInArrow(_neighbours(shared), "part int, n int, steps binary, counts binary")
              .repartition("part").sortWithinPartitions("part")
              .mapInArrow(_exchange(transitions), "part int, classes binary").collect())
    classes = classes.copy()
    for row in better:
        at = row["part"] * SLOT_RANGE
        classes[at:at + SLOT_RANGE] = np.frombuffer(row["classes"], np.uint8)
    return classes


def _by_hash(parts: int):
    """Each block's words and training counts, cut by ranges of word hashes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, b in _blocks(batches):
            cuts = np.searchsorted(b.words, (np.arange(1, parts) * (2.0 ** 64 / parts)).astype(np.uint64))
            cuts = np.concatenate(([0], cuts, [len(b.words)]))
            spans = list(zip(cuts[:-1], cuts[1:], strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(parts, dtype=np.int32)), pa.array([batch.column("block")[i].as_py()] * parts),
                 pa.array([b.words[x:y].tobytes() for x, y in spans], pa.binary()),
                 pa.array([b.counts[x:y].tobytes() for x, y in spans], pa.binary())], ["part", "block", "words", "counts"])
    return cut


def _sum_counts(classes):
    """Send each block the corpus-wide counts of its words; one more row holds words and tokens per class."""
    def total(rows: pa.Table) -> pa.Table:
        words = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("words")]
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in rows.column("counts")])
        known, number = np.unique(np.concatenate(words), return_inverse=True)
        sums = np.bincount(number, counts, minlength=len(known))
        own = classes.value[(known % np.uint64(SLOTS)).astype(np.int64)]
        per_class = np.stack((np.bincount(own, sums > 0, CLASSES), np.bincount(own, sums, CLASSES)))
        cuts = np.cumsum([len(w) for w in words])[:-1]
        back = [x.astype(np.int64).tobytes() for x in np.split(sums[number], cuts)]
        return pa.table({"part": pa.array(rows.column("part").to_pylist() + [None], pa.int32()),
                         "block": pa.array(rows.column("block").to_pylist() + [None], pa.int64()),
                         "counts": pa.array([*back, per_class.tobytes()], pa.binary())})
    return total


def _score(classes: np.ndarray, transitions: np.ndarray, per_class: np.ndarray):
    vocabulary, tokens = per_class.sum(axis=1)
    smooth = transitions + 0.5 * (per_class[1] + 1) / (tokens + CLASSES) * CLASSES
    follow = smooth / smooth.sum(axis=1, keepdims=True)
    room = per_class[1] + 0.5 * (per_class[0] + 1)
    log_follow, log_unknown = np.log10(follow), np.log10(follow @ (0.5 / room))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, b in _blocks(batches):
            parts = sorted(batch.column("totals")[i].as_py(), key=lambda x: x["part"])
            count = np.frombuffer(b"".join(x["counts"] for x in parts), np.int64)
            own, known = classes.value[b.slots], count > 0
            # After an unknown word the last known one counts.
            left = np.maximum.accumulate(np.where(known[b.before], np.arange(len(b.before)), 0))
            context = own[b.before[left]]
            within = np.log10((count + 0.5) / room[own])
            base = np.log10((count + 0.5) / (tokens + 0.5 * (vocabulary + 1)))
            model = np.where(known[b.tokens], log_follow[context, own[b.tokens]] + within[b.tokens], log_unknown[context])
            first = np.cumsum(b.lengths) - b.lengths
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_ids")[i].values, batch.column("held_out")[i].values,
                 pa.array(b.lengths.astype(np.int64)),
                 pa.array(np.add.reduceat(known[b.tokens].astype(np.int64), first)),
                 pa.array(np.full(len(first), int(tokens))),
                 pa.array(np.add.reduceat(base[b.tokens], first)), pa.array(np.add.reduceat(model, first))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return score


def _session_for_blocks(spark: SparkSession) -> SparkSession:
    """A session of the same application whose tasks take few rows at a time; the caller's own keeps its settings."""
    own = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled", "spark.sql.session.timeZone"):
        own.conf.set(name, spark.conf.get(name))
    for name in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize",
                 "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"):
        own.conf.set(name, str(ROWS_AT_ONCE))
    return own


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows of ``docs(doc_id, text)`` that are not ``held_out`` and score them all.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: log10 probabilities under add-a-half unigrams and under the class
    model. Tokens are words (runs of bytes outside space and 0x09-0x0D, A-Z
    lower-cased) and one end per text, so a null or empty text has one token.
    Each class keeps room for one unseen word. Where ``held_out`` is null the
    row is trained on. Repeated rows count and are returned each time.
    """
    spark = docs.sparkSession
    blocks = written(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
                     .mapInArrow(_tokenise, _BLOCK), "tokens", _session_for_blocks(spark))
    # A task sums the counts of one range of word hashes; it gets no more words than four blocks may have.
    parts = max(partitions(docs), blocks.count() // 4)

    # Frequent words start as classes of their own: no more than CLASSES - 1 reach the driver.
    frequent = (blocks.mapInArrow(_word_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "slot").limit(CLASSES - 1).collect())
    classes = np.zeros(SLOTS, np.uint8)
    for number, row in enumerate(frequent, 1):
        classes[row["slot"]] = number
    classes = _exchanged(blocks, classes, None)
    likelihood = -np.inf
    while True:
        table = _transitions(blocks, classes)
        now = _likelihood(table)
        if now > likelihood:
            best = classes, table
        if now - likelihood < SETTLED:
            break
        likelihood = now
        classes = _exchanged(blocks, classes, table)
    classes, table = best

    shared = spark.sparkContext.broadcast(classes)
    counts = written(blocks.mapInArrow(_by_hash(parts), "part int, block long, words binary, counts binary")
                     .groupBy("part").applyInArrow(_sum_counts(shared), "part int, block long, counts binary"), "counts")
    per_class = np.zeros((2, CLASSES))
    for row in counts.where("block IS NULL").toLocalIterator():
        per_class += np.frombuffer(row["counts"]).reshape(2, CLASSES)
    totals = (counts.where("block IS NOT NULL").groupBy("block")
              .agg(F.collect_list(F.struct("part", "counts")).alias("totals")))
    scores = blocks.drop("counts").join(totals, "block").mapInArrow(
        _score(shared, table, per_class),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return written(scores, "scores", spark)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts per slot, rare words of the block left out: they cannot be among the most frequent."""
    for _, _, b in _blocks(batches):
        often = b.counts > len(b.tokens) / 100_000
        yield pa.RecordBatch.from_arrays([pa.array(b.slots[often]), pa.array(b.counts[often].astype(np.int64))],
                                         ["slot", "n"])
