"""Find toxic texts by logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

Features are single words, neighbouring words, and words with one or two
others between them; A-Z count as a-z and punctuation is left out. Each longer
word also counts by its beginning, since many languages inflect. A feature
counts once per text, so one insult weighs as much in a long text as in a short
one. Each feature learns at a rate of its own, and the L1 penalty keeps all
features that don't matter at exactly 0: only the few others are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.tables import written
from reviewhouse.llm.text_arrays import (TERM_BYTES, WORD_CODES, mix, prefix_hashes, span_hashes, text_chunks,
                                         word_spans)

#: Hashed places for features; the last one is the constant feature.
PLACES = 1 << 19
#: Labelled texts that training reads at most.
TRAINING_TEXTS = 10_000
#: Bytes of a longer word that stand for all its forms.
STEM_BYTES = 5


def features(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``row number * PLACES + place`` of every word, stem, pair and skip-gram, repeats included."""
    starts, ends, rows = word_spans(content, bounds, TERM_BYTES)
    sums = prefix_hashes(WORD_CODES[content])
    words = span_hashes(sums, starts, ends)
    longer = ends - starts > STEM_BYTES
    stems = mix(span_hashes(sums, starts[longer], starts[longer] + STEM_BYTES))
    found = [(rows, words), (rows[longer], stems)]
    for gap in (1, 2, 3):
        same = rows[gap:] == rows[:-gap]
        found.append((rows[gap:][same], mix(words[:-gap] * np.uint64(31) + words[gap:] + np.uint64(gap))[same]))
    return np.concatenate([r * PLACES + (h % np.uint64(PLACES - 1)).astype(np.int64) for r, h in found])


@dataclass(frozen=True)
class ToxicityModel:
    """The features with a weight, in order of their places."""

    places: np.ndarray
    weights: np.ndarray


class Learner:
    """FTRL-proximal state: one gradient sum ``z`` and one sum of squares ``n`` per feature."""

    def __init__(self, z: np.ndarray, n: np.ndarray, rate: float = 1.0, l1: float = 4.0, l2: float = 0.1):
        self.z, self.n, self.rate, self.l1, self.l2 = z, n, rate, l1, l2

    def weights(self, places: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[places], self.n[places]
        pulled = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, pulled / ((1 + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, places: np.ndarray, label: int) -> None:
        """Take one step for a text with these distinct features."""
        w = self.weights(places)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[places]
        self.z[places] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.rate * w
        self.n[places] = n + slope * slope


def _text_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, content, bounds in text_chunks(batch.column("text")):
            found = np.unique(features(content, bounds))
            cuts = np.searchsorted(found, np.arange(end - first + 1) * PLACES)
            places = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found % PLACES, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("turn")[first:end], batch.column("label")[first:end], places], ["turn", "label", "places"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS, passes: int = 2) -> ToxicityModel:
    """Learn from the texts of ``docs(doc_id, text)`` that ``labels(doc_id, label)`` marks with 0 or 1.

    At most ``most`` labels are used, chosen and ordered by a hash of the id;
    null labels and ids are left out, repeated ones count as often as they
    stand. Texts become lists of features in parallel; each pass then streams
    these lists through one task, whose memory doesn't grow with them. Without
    any label every text scores 0.5.
    """
    spark = docs.sparkSession
    turn = F.xxhash64(F.col("doc_id").cast("string"), F.lit("toxicity"))
    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
              .select("doc_id", F.col("label").cast("int").alias("label"), turn.alias("turn"))
              .orderBy("turn", "label").limit(most))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("turn", "label", "text")
    listed = written(texts.mapInArrow(_text_features, "turn long, label int, places array<int>"), "toxicity-features")
    learner = Learner(np.zeros(PLACES), np.zeros(PLACES))
    for _ in range(passes):
        state = spark.sparkContext.broadcast((learner.z, learner.n))

        def learn(batches: Iterator[pa.RecordBatch], state=state) -> Iterator[pa.RecordBatch]:
            learner = Learner(*(part.copy() for part in state.value))
            for batch in batches:
                lists = batch.column("places")
                bounds, places = lists.offsets.to_numpy(), lists.values.to_numpy()
                for row, label in enumerate(batch.column("label").to_pylist()):
                    learner.learn(np.append(places[bounds[row]:bounds[row + 1]], PLACES - 1), label)
            yield pa.RecordBatch.from_arrays([pa.array([learner.z.tobytes()]), pa.array([learner.n.tobytes()])], ["z", "n"])

        # One row of fixed size, however many texts there are.
        after = (listed.repartition(1).sortWithinPartitions("turn", "label", "places")
                 .mapInArrow(learn, "z binary, n binary").first())
        state.destroy()
        if after is None:
            break
        learner = Learner(np.frombuffer(after["z"]), np.frombuffer(after["n"]))
    weights = learner.weights(slice(None))
    places = np.flatnonzero(weights)
    return ToxicityModel(places, weights[places])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of ``docs(text, ...)`` with its ``toxicity``, 0 to 1.

    Texts without words, null ones too, get the model's base score. An
    existing column ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(PLACES)
        weights[shared.value.places] = shared.value.weights
        for batch in batches:
            total = np.full(batch.num_rows, weights[PLACES - 1])
            for first, end, content, bounds in text_chunks(batch.column("text")):
                found = features(content, bounds)
                found = np.unique(found[weights[found % PLACES] != 0])
                total[first:end] += np.bincount(found // PLACES, weights[found % PLACES], minlength=end - first)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                                             [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).cast("double").alias("toxicity")).schema)
