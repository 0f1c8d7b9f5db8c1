"""Judge text quality by logistic regression over hashed word n-grams, trained with follow-the-regularised-leader.

Features are single words and pairs of neighbours, each both as written
(A-Z lower-cased) and as shapes such as ``Aa,`` or ``a###``. A text's value
for a feature is the share of its n-grams that hash there, so its length
doesn't matter and a score is a sparse dot product. Training keeps per-feature
learning rates and drives useless weights to exactly 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.text_arrays import (WORD_CODES, mix, prefix_hashes, span_hashes, text_chunks, word_spans)

#: Hashed places for features, and thereby the size of the model: 1 MB.
PLACES = 1 << 18
#: Labelled texts that training reads at most.
TRAINING_TEXTS = 8_000
_BIAS = 0

_KIND = np.arange(256, dtype=np.uint8)
_KIND[97:123], _KIND[128:], _KIND[65:91], _KIND[48:58] = ord("a"), ord("a"), ord("A"), ord("9")


def features(content: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row number, place) of every n-gram; four views of each word."""
    starts, ends, rows = word_spans(content, bounds)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = span_hashes(prefix_hashes(WORD_CODES[content]), starts, ends)
    # A shape names each run of one kind of character once.
    kinds = _KIND[content]
    new = np.append(True, kinds[1:] != kinds[:-1])
    new[starts] = True
    at = np.append(0, np.cumsum(new))
    shapes = span_hashes(prefix_hashes(mix(kinds[new].astype(np.uint64) + np.uint64(977))), at[starts], at[ends])
    pairs = rows[1:] == rows[:-1]
    both = lambda x, salt: mix(x[:-1] * np.uint64(31) + x[1:] + np.uint64(salt))[pairs]
    places = np.concatenate((words, shapes, both(words, 1), both(shapes, 2))) % np.uint64(PLACES - 1) + np.uint64(1)
    return np.concatenate((rows, rows, rows[1:][pairs], rows[1:][pairs])), places.astype(np.int64)


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 3, rate: float = 1.0,
          l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """FTRL-proximal weights from (places, values) rows and 0/1 labels, one text at a time."""
    z, n, weights = np.zeros(PLACES), np.zeros(PLACES), np.zeros(PLACES, np.float32)
    for _ in range(passes):
        for (places, values), label in zip(texts, labels, strict=True):
            zi, ni = z[places], n[places]
            w = np.where(np.abs(zi) <= l1, 0, -(zi - np.sign(zi) * l1) / ((1e-3 + np.sqrt(ni)) / rate + l2))
            error = 1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label
            slope = error * values
            more = ni + slope * slope
            z[places] = zi + slope - (np.sqrt(more) - np.sqrt(ni)) / rate * w
            n[places] = more
    weights[:] = np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((1e-3 + np.sqrt(n)) / rate + l2))
    return weights


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        labels.append(batch.column("label").to_numpy())
        for first, end, content, bounds in text_chunks(batch.column("text")):
            rows, places = features(content, bounds)
            order = np.argsort(rows, kind="stable")
            cuts = np.searchsorted(rows[order], np.arange(1, end - first))
            for own in np.split(places[order], cuts):
                found, counts = np.unique(own, return_counts=True)
                texts.append((np.append(found, _BIAS).astype(np.int32),
                              np.append(counts / max(len(own), 1), 0.1).astype(np.float32)))
    weights = train(texts, np.concatenate(labels)) if texts else np.zeros(PLACES, np.float32)
    yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])


def fit_quality(labelled: DataFrame, most: int = TRAINING_TEXTS) -> np.ndarray:
    """Weights from ``labelled(text, label)``: at most ``most`` rows, chosen and ordered by a hash of the text.

    Rows with a null label are left out; without any row every text scores 0.5.
    """
    chosen = (labelled.where("label IS NOT NULL").select(F.coalesce("text", F.lit("")).alias("text"),
                                                         F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("text"), "label").limit(most).coalesce(1))
    return np.frombuffer(chosen.mapInArrow(_fit, "weights binary").collect()[0]["weights"], np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Every row of ``docs(text, ...)`` with its ``quality``, 0 to 1; null and blank texts get the model's base score.

    An existing column ``quality`` is replaced.
    """
    docs = docs.drop("quality")
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.full(batch.num_rows, 0.1 * float(shared.value[_BIAS]))
            for first, end, content, bounds in text_chunks(batch.column("text")):
                rows, places = features(content, bounds)
                sums = np.bincount(rows, shared.value[places], minlength=end - first)
                total[first:end] += sums / np.maximum(np.bincount(rows, minlength=end - first), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                                             [*batch.schema.names, "quality"])
    schema = docs.select("*", F.lit(0.0).cast("double").alias("quality")).schema
    return docs.mapInArrow(score, schema)
