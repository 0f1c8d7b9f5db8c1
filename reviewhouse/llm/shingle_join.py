"""Groups of documents whose word shingles overlap: a set-similarity join by PartEnum signatures.

Two documents are linked when the Jaccard index of their shingle sets reaches
a threshold; a group is what links connect. Candidates come from PartEnum:

* Set sizes are cut into bands so narrow that linked sets lie in the same or in
  neighbouring bands; a set takes part in its own band and in the next.
* Within a band, linked sets differ in at most ``k`` shingles. The space of
  shingle hashes is cut into about ``k / 2`` parts, so linked sets differ in at
  most one shingle in some part. Each half of a part is a signature: linked
  sets agree on at least one.
* A few spare parts make sure that linked sets agree on several signatures, so
  a set may leave out those that happen to hold none of its shingles; else all
  such sets would be candidates for each other.

Every linked pair therefore shares a signature. Sets that share one without
being alike are mostly told apart by a 256-bit sketch, loose enough to miss a
link with a chance of one in a thousand million; the exact Jaccard index
decides. Sets are compared in blocks of bounded size, and a block returns only
the links that hold its groups together, never all pairs. A family of near
copies is joined through a few of its members, so that its cost grows with its size.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.components import connected_components
from reviewhouse.llm.tables import written
from reviewhouse.llm.text_arrays import mix, text_chunks, word_hashes
from reviewhouse.operators.sizing import broadcast_if_small
from reviewhouse.session import checkpoint_root

#: Sets compared exactly with each other in one block, and about how many of a cluster visit all its blocks.
BLOCK = 256
LEADERS = 16
#: Sets whose sketches are compared in one block.
MEETING = 16_384
#: Shingles whose signatures one task compares, about 60 MB.
SHARE_SHINGLES = 12_000_000
#: Text hashed at once: while words are hashed, each byte takes about a hundred.
HASHED_BYTES = 256 << 10
#: The columns that hold a set's sketch.
SKETCH = ["sketch_0", "sketch_1", "sketch_2", "sketch_3"]
_SEED = np.uint64(0xA0761D6478BD642F)
_ORDERS = mix(np.arange(1, 65).astype(np.uint64)) | np.uint64(1)
_NIBBLES = np.arange(0, 64, 4, dtype=np.uint64)


def shingle_sets(content: np.ndarray, bounds: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row; a text of fewer words is one shingle."""
    rows, hashes = word_hashes(content, bounds)
    firsts = np.searchsorted(rows, np.arange(len(bounds)))
    factors = mix(np.arange(1, words + 1).astype(np.uint64))
    full = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        full += hashes[k:k + len(full)] * factors[k]
    full = mix(full)
    sets = []
    for first, end in zip(firsts[:-1], firsts[1:], strict=True):
        if end - first >= words:
            sets.append(np.unique(full[first:end - words + 1]))
        elif end > first:
            short = (hashes[first:end] * factors[:end - first]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(short + np.uint64(end - first)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def text_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The shingle set of each text, hashed a few texts at a time."""
    return [s for _, _, content, bounds in text_chunks(texts, HASHED_BYTES) for s in shingle_sets(content, bounds, words)]


def set_digest(shingles: np.ndarray) -> np.int64:
    """One 64-bit identity for a set; sets with equal digests are taken as the same set."""
    return mix(mix(shingles ^ _SEED).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]


def size_bands(similarity: float, largest: int) -> np.ndarray:
    """Upper ends of the size bands: the sets a set can be linked with lie in its band or a neighbouring one."""
    ends = [0]
    while ends[-1] < largest:
        ends.append(int((ends[-1] + 1) / similarity + 1e-9))
    return np.array(ends[1:])


def signatures(shingles: np.ndarray, ends: np.ndarray, similarity: float) -> np.ndarray:
    """PartEnum signatures of one set for its own size band and the next."""
    own = int(np.searchsorted(ends, len(shingles)))
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles ^ _SEED), out=sums[1:])
    found = []
    for band in (own, own + 1):
        apart = int((1 - similarity) / (1 + similarity) * 2 * ends[band] + 1e-9)
        needed = apart // 2 + 1
        spare = 1 + needed // 12 if needed >= 4 else 0
        parts = 2 * (needed + spare)
        cuts = (np.arange(1, parts) * (2.0 ** 64 / parts)).astype(np.uint64)
        at = np.concatenate(([0], np.searchsorted(shingles, cuts), [len(shingles)]))
        places = np.arange(parts).astype(np.uint64) + np.uint64((band + 1) << 32)
        signed = mix(sums[at[1:]] - sums[at[:-1]] + mix(places))
        empty = at[1:] == at[:-1]
        found.append(signed[~empty] if empty.reshape(-1, 2).any(axis=1).sum() <= spare else signed)
    return np.concatenate(found)


def _profiles(words: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, _ in text_chunks(batch.column("text")):
                sets = text_sets(batch.column("text").slice(first, end - first), words)
                sketches = np.array([sketch(s) for s in sets]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([set_digest(s) if len(s) else None for s in sets], pa.int64()),
                     *[pa.array(part) for part in sketches.T]],
                    ["doc_id", "n_shingles", "digest", *SKETCH])
    return profile


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Four bits each of 64 random members: sets name the same member as often as their Jaccard index says."""
    least = np.full(64, 2 ** 64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at:at + 4096, None] * _ORDERS).min(axis=0), out=least)
    return ((mix(least) & np.uint64(15)).reshape(4, 16) << _NIBBLES).sum(axis=1, dtype=np.uint64)


def unlike_members(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many of the 64 places sketches differ."""
    differ = a ^ b
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    return np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=-1)


def most_unlike(similarity: float, missed: float = 1e-9) -> int:
    """Places in which the sketches of linked sets may differ, so that a link is missed with a chance below ``missed``."""
    differ, chance = 1 - similarity, 0.0
    for places in range(64, 0, -1):
        chance += math.comb(64, places) * differ ** places * (1 - differ) ** (64 - places)
        if chance > missed:
            return places
    return 0


def _signature_rows(words: int, similarity: float, shares: int):
    """Signatures with the digests of their sets, one row for each share of the signature space.

    Signatures that several sets of a chunk hold are known to be shared. They
    go to shares of their own, dealt by chunk, and only one of their sets goes
    where signatures are compared, so that a frequent one is no single task's work.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = size_bands(similarity, 1 << 40)
        for batch in batches:
            for first, end, _, _ in text_chunks(batch.column("text")):
                texts = batch.column("text").slice(first, end - first)
                sets = {set_digest(s): s for s in text_sets(texts, words) if len(s)}
                if not sets:
                    continue
                signed = [signatures(s, ends, similarity) for s in sets.values()]
                owners = np.repeat(np.array(list(sets), np.int64), [len(s) for s in signed])
                keys = np.concatenate(signed)
                order = np.argsort(keys)
                keys, owners = keys[order], owners[order]
                again = np.append(False, keys[1:] == keys[:-1])
                known = again | np.append(again[1:], False)
                rows = [(shares + int(mix(owners[:1].view(np.uint64))[0] % np.uint64(shares)), keys[known], owners[known])]
                keys, owners = keys[~again], owners[~again]
                cuts = np.searchsorted(_share(keys, shares), np.arange(1, shares))
                rows += zip(range(shares), np.split(keys.astype(np.uint32), cuts), np.split(owners, cuts), strict=True)
                share, keys, owners = zip(*[row for row in rows if len(row[1])], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(share, pa.int32()), pa.array([k.tobytes() for k in keys], pa.binary()),
                     pa.array([o.tobytes() for o in owners], pa.binary())], ["share", "signatures", "digests"])
    return sign


def _share(keys: np.ndarray, shares: int) -> np.ndarray:
    """The share of each signature: equal ranges, so that sorted signatures are in order of their shares."""
    return (keys >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)


def _shared_signatures(shares: int):
    """``signature, digest`` of the signatures that more than one set holds, for one share."""
    def shared(key: tuple, rows: pa.Table) -> pa.Table:
        share, known = key[0].as_py(), key[0].as_py() >= shares
        read = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in rows.column(name)])
        keys, digests = read("signatures", np.uint64 if known else np.uint32), read("digests", np.int64)
        if known:
            keys = _share(keys, shares) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)
        else:
            order = np.lexsort((digests, keys))
            keys, digests = keys[order], digests[order]
            same = keys[1:] == keys[:-1]
            fresh = np.append(True, ~same | (digests[1:] != digests[:-1]))
            keys, digests = keys[fresh], digests[fresh]
            same = keys[1:] == keys[:-1]
            several = np.append(same, False) | np.append(False, same)
            keys, digests = keys[several] | np.uint64(share << 32), digests[several]
        return pa.table({"signature": keys.view(np.int64), "digest": digests})
    return shared


def _alike(nodes: np.ndarray, sketches: np.ndarray, unlike: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that hold together the sets of one signature whose sketches are close."""
    while len(nodes) > 1:
        head, reached = nodes[0], [sketches[0]]
        nodes, sketches = nodes[1:], sketches[1:]
        while reached and len(nodes):
            near = unlike_members(sketches, reached.pop()) <= unlike
            if near.any():
                yield np.full(near.sum(), head), nodes[near]
                reached.extend(np.unique(sketches[near], axis=0))
                nodes, sketches = nodes[~near], sketches[~near]


def holding_together(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by fewer ones that connect the same nodes: each node to the first of its group."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    groups, before = np.arange(len(nodes)), None
    while before is None or (groups != before).any():
        before = groups.copy()
        least = np.minimum(groups[a], groups[b])
        np.minimum.at(groups, a, least)
        np.minimum.at(groups, b, least)
        groups = groups[groups]
    other = groups != np.arange(len(nodes))
    return nodes[groups[other]], nodes[other]


def _close_sketches(unlike: int):
    """Links between sets that meet and have close sketches, for many meetings at once."""
    def close(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        meeting, nodes = rows.column("meeting").to_numpy(), rows.column("digest").to_numpy()
        sketches = np.stack([rows.column(part).to_numpy() for part in SKETCH], axis=1).view(np.uint64)
        order = np.lexsort((nodes, meeting))
        meeting, nodes, sketches = meeting[order], nodes[order], sketches[order]
        first = np.flatnonzero(np.append(True, meeting[1:] != meeting[:-1]))
        sizes = np.diff(np.append(first, len(meeting)))
        found = []
        for low, high in itertools.combinations(range(6), 2):
            at = first[(sizes > high) & (sizes <= 6)]
            at = at[unlike_members(sketches[at + low], sketches[at + high]) <= unlike]
            found.append((nodes[at + low], nodes[at + high]))
        for at, size in zip(first[sizes > 6], sizes[sizes > 6], strict=True):
            found.extend(_alike(nodes[at:at + size], sketches[at:at + size], unlike))
        heads, others = holding_together(*(np.concatenate(x) for x in zip(*found, strict=True)))
        return pa.table({"a": heads, "b": others})
    return close


def linked_groups(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set the number of the first set that exact links connect it with."""
    sizes = np.array([len(s) for s in sets])
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[columns] > 1
    renumbered = np.cumsum(counts > 1) - 1
    columns, owner = renumbered[columns[shared]], owner[shared]
    order = np.argsort(columns, kind="stable")
    columns, owner = columns[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int((counts > 1).sum()), width):
        a, b = np.searchsorted(columns, (low, low + width))
        table = np.zeros((len(sets), width), np.float32)
        table[owner[a:b], columns[a:b] - low] = 1
        common += table @ table.T
    either = sizes[:, None] + sizes[None, :] - common
    linked = common >= np.float64(similarity) * either - 1e-6
    np.fill_diagonal(linked, True)
    groups = np.arange(len(sets))
    while True:
        smaller = np.where(linked, groups[None, :], len(sets)).min(axis=1)
        if (smaller == groups).all():
            return groups
        groups = smaller


def _sets(words: int):
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, _ in text_chunks(batch.column("text")):
                found = text_sets(batch.column("text").slice(first, end - first), words)
                rows = [batch.column(c).slice(first, end - first) for c in ("cluster", "pieces", "digest")]
                yield pa.RecordBatch.from_arrays(
                    [*rows, pa.array([set_digest(s) if len(s) else None for s in found], pa.int64()),
                     pa.array([s.tobytes() for s in found], pa.binary())],
                    ["cluster", "pieces", "digest", "found", "shingles"])
    return sets_of


def _candidate_links(docs: DataFrame, profiles: DataFrame, words: int, similarity: float) -> DataFrame:
    """``a, b``: digests of sets that share a signature and have close sketches, as few as hold them together."""
    shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    shares = min(1 << 20, max(8, shingles // SHARE_SHINGLES))
    shared = written(
        docs.where("doc_id IS NOT NULL").mapInArrow(_signature_rows(words, similarity, shares),
                                                    "share int, signatures binary, digests binary")
        .groupBy("share").applyInArrow(_shared_signatures(shares), "signature long, digest long"), "signatures")
    # Sets that share a frequent signature meet in blocks.
    frequent = (shared.groupBy("signature").agg(F.count("*").alias("holders")).where(F.col("holders") > MEETING)
                .select("signature", F.ceil(F.col("holders") / MEETING).cast("int").alias("pieces")))
    sketches = profiles.where("digest IS NOT NULL").groupBy("digest").agg(*[F.min(part).alias(part) for part in SKETCH])
    piece = F.pmod(F.xxhash64("digest"), F.col("pieces")).cast("int")
    blocks = F.when(F.col("pieces").isNull(), F.array("signature")).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("pieces") - 1),
                    lambda other: F.xxhash64("signature", F.least(piece, other), F.greatest(piece, other))))
    meetings = (shared.join(frequent, "signature", "left").select("digest", F.explode(blocks).alias("meeting"))
                .join(sketches, "digest"))
    return (meetings.groupBy(F.pmod(F.xxhash64("meeting"), F.lit(shares)).alias("share"))
            .applyInArrow(_close_sketches(most_unlike(similarity)), "a long, b long"))


def _exact_links(sets: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: links that hold together what is linked within each cluster of ``sets(cluster, pieces, digest, shingles)``.

    Each piece of a cluster is compared within itself and with about
    ``LEADERS`` sets that visit all pieces, which joins most families at once.
    Only what then stands apart from a cluster's largest group is compared with
    everything else in it.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("digest")
        groups = linked_groups([np.frombuffer(s, np.uint64) for s in rows["shingles"]], similarity)
        digests = rows["digest"].to_numpy()
        other = groups != np.arange(len(groups))
        return pd.DataFrame({"a": digests[groups[other]], "b": digests[other]})

    piece = lambda pieces: F.pmod(F.xxhash64("digest"), pieces).cast("int")
    up_to = lambda first, end: F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<int>"))
    leads = F.pmod(F.xxhash64("digest", F.lit(1)), F.col("pieces") * (BLOCK // LEADERS)) == 0
    own = sets.select("cluster", "digest", "shingles", F.explode(
        F.when(leads, up_to(F.lit(0), F.col("pieces"))).otherwise(F.array(piece(F.col("pieces"))))).alias("piece"))
    links = written(own.groupBy("cluster", "piece").applyInPandas(compare, "a long, b long"), "links")

    large = sets.where("pieces > 1").select("cluster", "digest")
    grouped = large.join(connected_components(links), F.col("digest") == F.col("node"), "left").select(
        "cluster", "digest", F.coalesce("component", "digest").alias("linked"))
    counted = grouped.groupBy("cluster", "linked").agg(F.count("*").alias("n"))
    rest = (counted.groupBy("cluster").agg(F.max_by("linked", F.struct("n", "linked")).alias("largest"),
                                           F.max("n").alias("within"), F.sum("n").alias("n"))
            .where("n > within")
            .select("cluster", "largest", F.ceil((F.col("n") - F.col("within")) / BLOCK).cast("int").alias("apart"),
                    F.ceil(F.col("within") / BLOCK).cast("int").alias("together")))
    # Pieces of what stands apart come first; those of the largest group follow and need not meet each other.
    placed = grouped.join(rest, "cluster").select("digest", "apart", "together", (F.col("linked") == F.col("largest")).alias("inside"))
    at = F.when(F.col("inside"), F.col("apart") + piece(F.col("together"))).otherwise(piece(F.col("apart")))
    others = up_to(F.lit(0), F.when(F.col("inside"), F.col("apart")).otherwise(F.col("apart") + F.col("together")))
    blocks = sets.join(placed, "digest").select("cluster", "digest", "shingles", F.explode(F.transform(
        others, lambda other: F.struct(F.least(at, other).alias("low"), F.greatest(at, other).alias("high")))).alias("block"))
    return links.union(blocks.groupBy("cluster", "block").applyInPandas(compare, "a long, b long"))


def similar_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document
    itself included. Words are runs of bytes outside space and 0x09-0x0D with
    A-Z lower-cased. Null, empty and blank texts have no shingles and stand
    alone; equal sets always belong together. A row without ``doc_id`` gets a
    null group and links nothing. Other columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    columns = ", ".join(f"{name} long" for name in ("doc_id", "n_shingles", "digest", *SKETCH))
    profiles = written(docs.mapInArrow(_profiles(words), columns), "profiles")
    named = profiles.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    clusters = connected_components(_candidate_links(docs, named, words, similarity))

    # Of equal sets one is read again.
    pieces = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("pieces"))
    readers = named.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    members = written(clusters.join(pieces, "component").join(readers, F.col("node") == F.col("digest"))
                      .select("doc_id", "digest", F.col("component").alias("cluster"), "pieces"), "members")
    # While the candidates are few, the texts need no shuffle.
    sets = written(docs.join(broadcast_if_small(members), "doc_id").select("cluster", "pieces", "digest", "text")
                   .mapInArrow(_sets(words), "cluster long, pieces int, digest long, found long, shingles binary")
                   .where("digest = found").drop("found"), "sets")
    groups = connected_components(_exact_links(sets, similarity))
    found = profiles.join(groups, F.col("digest") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "digest").alias("component"))
    firsts = found.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("first"))
    return found.join(firsts, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")).alias("component_id"))
