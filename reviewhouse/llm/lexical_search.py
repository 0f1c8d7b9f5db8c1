"""Rank documents for queries by the rare terms they share, through an index whose blocks are skipped exactly.

Documents are indexed in parts. In a part, each term has a list of the
documents that hold it, cut into blocks of documents that resemble each other.
A block is summarised by the largest value that any of its documents has for
each term, so a query's value of the summary is never below that of a document
in the block. A block is skipped if this bound is lower than the score that the
query's results have reached already, and a term's whole list if documents
holding only that term and less valuable ones can't reach it. The results are
those of scoring every document.

Each task goes through its documents part by part and keeps the best of them
per query, so bounds get sharper as it goes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse.llm.tables import written
from reviewhouse.llm.text_arrays import TERM_BYTES, text_chunks, word_hashes

#: Terms of queries that one pass over the documents looks up, about.
TERMS_PER_PASS = 50_000
#: Postings in a block, about.
BLOCK = 32
#: Values (documents by query terms) that a part of the index holds at most; 48 MB.
PART_VALUES = 6_000_000
_DIRECTIONS = 16
#: Documents in a task's first part; the next ones double in size, since bounds are loose at first.
_FIRST_PART = 64


def term_counts(content: np.ndarray, bounds: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """Terms of each row, and (row, place in ``known``, count) of the known terms in them."""
    rows, terms = word_hashes(content, bounds, TERM_BYTES)
    lengths = np.bincount(rows, minlength=len(bounds) - 1)
    if not len(known) or not len(terms):
        return lengths, *np.zeros((3, 0), np.int64)
    place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    held = known[place] == terms
    pairs, counts = np.unique(rows[held] * len(known) + place[held], return_counts=True)
    return lengths, pairs // len(known), pairs % len(known), counts


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, content, bounds in text_chunks(batch.column("text")):
            rows, terms = word_hashes(content, bounds, TERM_BYTES)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(first + rows)),
                                              pa.array(terms.view(np.int64))], ["item_id", "term"])


class Questions:
    """The queries of one pass; ``asked`` marks the terms (rows) of each query (column)."""

    def __init__(self, asked: np.ndarray):
        self.asked = asked
        self.terms = [np.flatnonzero(column) for column in asked.T]
        self.of_term = [np.flatnonzero(row) for row in asked]
        # Only terms that stand in a query together with a term matter in the summaries of its list.
        self.beside = [np.flatnonzero(asked[:, own].any(1)) for own in self.of_term]
        self.shares = [asked[np.ix_(near, own)].astype(np.float64)
                       for near, own in zip(self.beside, self.of_term, strict=True)]


class Part:
    """An index of a few thousand documents over the terms of the queries.

    ``rows``, ``places`` and ``value`` are its postings: document, term and
    what the term is worth there.
    """

    def __init__(self, size: int, terms: int, rows: np.ndarray, places: np.ndarray, value: np.ndarray):
        self.values = np.zeros((size, terms))
        self.values[rows, places] = value
        by_term = np.argsort(places, kind="stable")
        self.docs = rows[by_term]
        self.starts = np.searchsorted(places[by_term], np.arange(terms + 1))
        directions = np.random.default_rng(0).standard_normal((terms, _DIRECTIONS)).astype(np.float32)
        self.sketches = np.sqrt(self.values, dtype=np.float32) @ directions

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents holding the term, those that resemble each other together, and where each block starts."""
        docs = self.docs[self.starts[term]:self.starts[term + 1]]
        centres = self.sketches[docs[::BLOCK]]
        nearest = (self.sketches[docs] @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
        order = nearest.argsort(kind="stable")
        nearest = nearest[order]
        return docs[order], np.append(0, (nearest[1:] != nearest[:-1]).nonzero()[0] + 1)

    def candidates(self, questions: Questions, least: np.ndarray) -> np.ndarray:
        """(document, query) pairs that may score ``least[query]`` or more."""
        asked = questions.asked
        highest = self.values.max(0)
        # Terms by rising value: what a document can reach with a term and all less valuable ones.
        order = np.argsort(highest, kind="stable")
        reach = np.zeros(asked.shape)
        reach[order] = np.cumsum(asked[order] * highest[order, None], axis=0)
        needed = asked & (reach >= least)
        maybe = np.zeros((len(self.values), asked.shape[1]), bool)
        lengths = np.diff(self.starts)
        for term in np.flatnonzero(needed.any(1) & (lengths > 0)):
            queries = questions.of_term[term]
            if lengths[term] <= BLOCK:
                # Scoring a single block costs no more than its summary.
                docs, some = self.docs[self.starts[term]:self.starts[term + 1]], needed[term, queries]
            else:
                docs, starts = self.blocks(term)
                summaries = np.maximum.reduceat(self.values[docs[:, None], questions.beside[term]], starts, axis=0)
                some = (summaries @ questions.shares[term] >= least[queries]) & needed[term, queries]
                some = some.repeat(np.diff(starts, append=len(docs)), axis=0)
            maybe[docs[:, None], queries] |= some
        return maybe


class Results:
    """The ``k`` best documents per query so far."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries

    def least(self) -> np.ndarray:
        """The score that a further document needs; equal scores go to the smaller id."""
        return np.array([s[-1] if len(s) == self.k else 1 for s in self.scores])

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.concatenate((self.ids[query], ids[scores > 0]))
        scores = np.concatenate((self.scores[query], scores[scores > 0]))
        best = np.lexsort((ids, -scores))[:self.k]
        self.ids[query], self.scores[query] = ids[best], scores[best]


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of ``docs(doc_id, text)`` for each item of ``queries(item_id, text)``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z
    count as a-z. A term held by df of the N documents with terms weighs
    ``floor(1000 ln((2N + 2) / (2 df + 1)))``; its value in a document falls
    with the document's length and levels off as it is repeated. Returns
    ``item_id, rank, doc_id, score`` of documents scoring above 0, ties by
    ``doc_id``. Queries with the same id (or none) are one query with the
    terms of all. Texts without terms are neither found nor counted; documents
    without an id are counted, but can't be named as results.
    """
    item = queries.schema["item_id"].dataType.simpleString()
    terms = written(queries.select("item_id", "text").mapInArrow(_query_terms, f"item_id {item}, term long").distinct(),
                    "query-terms")
    passes = max(1, -(-terms.count() // TERMS_PER_PASS))
    turn = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = [_search(docs, terms.where(turn == number), k) for number in range(passes)]
    return reduce(DataFrame.unionByName, found)


def _search(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """Answer the queries of one pass, given as ``terms(item_id, term)``."""
    spark = docs.sparkSession
    items = terms.groupBy("item_id").agg(F.collect_set("term").alias("terms")).collect()
    held = [np.array(item["terms"], np.int64).view(np.uint64) for item in items]
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]))
    asked = np.zeros((len(known), len(items)), bool)
    for query, own in enumerate(held):
        asked[np.searchsorted(known, own), query] = True
    shared = spark.sparkContext.broadcast((known, asked))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents per known term; then all documents with terms, and all terms in them."""
        known = shared.value[0]
        totals = np.zeros(len(known) + 2, np.int64)
        for batch in batches:
            for _, _, content, bounds in text_chunks(batch.column("text")):
                lengths, _, places, _ = term_counts(content, bounds, known)
                totals[:-2] += np.bincount(places, minlength=len(known))
                totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["place", "n"])

    counted = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect()
    totals = np.zeros(len(known) + 2, np.int64)
    for place, n in counted:
        totals[place] = n
    n_docs, n_terms = int(totals[-2]), int(totals[-1])
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in totals[:-2]], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, asked = shared.value
        questions = Questions(asked)
        results, size = Results(asked.shape[1], k), _FIRST_PART
        for batch in batches:
            ids = batch.column("doc_id")
            for first, end, content, bounds in text_chunks(batch.column("text")):
                lengths, rows, places, times = term_counts(content, bounds, known)
                spread = 50 + 50 * lengths[rows] * n_docs // max(n_terms, 1)
                value = weights[places] * (1_000_000_000 * times // (1000 * times + 20 * spread))
                at = 0
                while at < end - first:
                    size = max(1, min(2 * size, PART_VALUES // max(len(known), 1)))
                    these = slice(*np.searchsorted(rows, (at, at + size)))
                    part = Part(min(size, end - first - at), len(known), rows[these] - at, places[these], value[these])
                    maybe = part.candidates(questions, results.least())
                    for query in np.flatnonzero(maybe.any(0)):
                        found = np.flatnonzero(maybe[:, query])
                        scores = part.values[found[:, None], questions.terms[query]].sum(1).astype(np.int64)
                        results.add(query, ids.take(pa.array(first + at + found)).to_numpy(), scores)
                    at += len(part.values)
        for query, (found, scores) in enumerate(zip(results.ids, results.scores, strict=True)):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query, np.int32)), pa.array(found),
                                              pa.array(scores)], ["query", "doc_id", "score"])

    best = (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(rank, "query int, doc_id long, score long").withColumn("share", F.spark_partition_id() % 64))
    # Tasks' results are narrowed down in shares first, so that no task gets those of all others.
    for keys in (["query", "share"], ["query"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
        best = best.withColumn("rank", place).where(F.col("rank") <= k)
    names = spark.createDataFrame([(query, item["item_id"]) for query, item in enumerate(items)],
                                  T.StructType([T.StructField("query", T.IntegerType()), terms.schema["item_id"]]))
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
