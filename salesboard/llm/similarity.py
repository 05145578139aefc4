"""Join documents whose sets of word n-grams have a high Jaccard similarity.

1. Texts with equal n-gram sets form a class; the rest works on one member of each class.
2. A MinHash forest proposes candidates. In each tree, a class has a path of hashes, one byte a level,
   so that similar classes share the beginning of their paths. The beginning that has to match is
   shortened until the forest reaches the target recall. That recall is measured: some texts are
   compared exactly with all others, and their links are looked up in the forest.
3. All classes below the same node are looked at together, in blocks where there are very many. An
   estimate from further hashes removes the clearly different ones.
4. Candidates that hang together are compared exactly, all with all, in blocks of bounded size.
   Blocks return how many partners each class has and just enough links to connect them.

Texts of fewer words than an n-gram have one n-gram, their whole text. Null texts and texts without
words link with nothing. Rows that repeat an id with another text count as documents of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from salesboard.llm.components import connected_components, cut, stored
from salesboard.llm.words import Words, mix, small_batches, words_of

TREES, DEPTH = 24, 8
#: One-byte hashes that estimate a pair's similarity before it is compared exactly.
CHECKS = 64
#: The estimate may fall short by so much, four standard deviations.
SLACK = 0.2
#: Classes that are compared with each other at once, and rows below a node that form one block.
BLOCK, STRIP = 512, 2048
#: Texts that are compared with all others to measure recall, and how long they may be. They go to every task.
AUDITED, AUDITED_BYTES = 128, 8192


def matching_depth(similarity: float, recall: float) -> int:
    """The longest path at which pairs of this similarity share one in some tree often enough, in theory."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** TREES < recall:
        depth -= 1
    return depth


def audited_depth(found: dict[tuple[int, int], int], depth: int, recall: float) -> int:
    """Shorten `depth` until the audited texts find enough of their links, each text counting alike.

    `found[text, shared]` is the number of its links whose longest common path has that length.
    """
    texts = {text for text, _ in found}
    links = lambda text, least: sum(n for (t, shared), n in found.items() if t == text and shared >= least)
    while depth > 1 and sum(links(t, depth) / links(t, 0) for t in texts) < recall * len(texts):
        depth -= 1
    return depth


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each text in order, and where each text's begin."""
    hashes, at = words.runs(size)
    owner = words.texts()[at]
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < size))
    if len(short):
        whole = words.spans(words.first[short], words.first[short + 1])[0]
        hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(words.first)))


def signatures(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each n-gram set, none empty: its class, its path in each tree, and its hashes for estimates."""
    count = len(first) - 1
    paths, checks = np.zeros((count, TREES), np.uint64), np.zeros((count, CHECKS), np.uint8)
    if not count:
        return np.zeros(0, np.int64), paths, checks
    low = hashes ^ (hashes >> np.uint64(32))
    for i, factor in enumerate(mix(np.arange(1, TREES * DEPTH + CHECKS + 1, dtype=np.uint64)) | np.uint64(1)):
        smallest = mix(np.minimum.reduceat(low * factor, first[:-1])) & np.uint64(255)
        if i < TREES * DEPTH:
            paths[:, i // DEPTH] = paths[:, i // DEPTH] << np.uint64(8) | smallest
        else:
            checks[:, i - TREES * DEPTH] = smallest
    return mix(np.add.reduceat(mix(hashes), first[:-1])).view(np.int64), paths, checks


class Audit:
    """A few texts that are compared exactly with all others, to see how long a path each link shares."""

    def __init__(self, texts: list[str], size: int, similarity: float):
        hashes, first = shingle_sets(words_of(pa.array(texts, pa.string())), size)
        self.sizes, self.similarity = np.diff(first)[np.diff(first) > 0], similarity
        self.names, self.paths, _ = signatures(hashes, np.append(0, np.cumsum(self.sizes)))
        self.values, column = np.unique(hashes, return_inverse=True)
        holds = np.zeros((len(self.values), len(self.sizes)), bool)
        holds[column, np.repeat(np.arange(len(self.sizes)), self.sizes)] = True
        self.holds = np.packbits(holds, axis=1)

    def links(self, hashes: np.ndarray, first: np.ndarray, names: np.ndarray, paths: np.ndarray) -> Counter[tuple[int, int]]:
        """How many of these sets each audited text links with, by the length of the path they share."""
        found: Counter[tuple[int, int]] = Counter()
        if not len(self.values):
            return found
        column = np.minimum(np.searchsorted(self.values, hashes), len(self.values) - 1)
        known = self.values[column] == hashes
        hits = np.diff(np.append(0, np.cumsum(known))[first])
        for i in np.flatnonzero(hits >= self.similarity * np.diff(first)):
            part = slice(first[i], first[i + 1])
            common = np.unpackbits(self.holds[column[part][known[part]]], axis=1, count=len(self.sizes)).sum(axis=0, dtype=np.int64)
            linked = (common >= self.similarity * (self.sizes + first[i + 1] - first[i] - common) - 1e-6 * common) & (self.names != names[i])
            for text in np.flatnonzero(linked).tolist():
                apart = int((self.paths[text] ^ paths[i]).min())  # the tree with the longest common path
                found[text, DEPTH - (apart.bit_length() + 7) // 8] += 1
        return found


def _audit(rows: DataFrame, size: int, similarity: float) -> Audit:
    """An audit of rows picked by a hash, so that every run picks the same."""
    texts = rows.where(F.octet_length("text").between(1, AUDITED_BYTES)).orderBy(F.xxhash64("text_hash", "doc_id"), "text_hash").limit(AUDITED)
    return Audit(sorted({row.text for row in texts.select("text").collect()}), size, similarity)


def _sketches(documents: DataFrame, size: int, audit: Audit) -> DataFrame:
    """(doc_id, text_hash, class, paths, checks, audited); `audited` has an audit's counts for the rows around it."""
    counts = pa.list_(pa.struct([("text", pa.int32()), ("shared", pa.int32()), ("links", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, first = shingle_sets(words_of(batch.column("text")), size)
            empty = np.diff(first) == 0
            first = np.append(first[:-1][~empty], len(hashes))
            names, paths, checks = signatures(hashes, first)
            found = [{"text": t, "shared": d, "links": n} for (t, d), n in audit.links(hashes, first, names, paths).items()]
            at = np.append(0, np.cumsum(~empty))
            placed = np.minimum(at[:-1], max(len(names) - 1, 0))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(names[placed] if len(names) else np.zeros(len(empty), np.int64), mask=empty),
                    pa.ListArray.from_arrays(pa.array((at * TREES).astype(np.int32)), pa.array(paths.ravel().view(np.int64))),
                    pa.array([None if none else checks[i].tobytes() for none, i in zip(empty, placed)], pa.binary()),
                    pa.array([found or None, *[None] * (batch.num_rows - 1)][: batch.num_rows], counts),
                ],
                ["doc_id", "text_hash", "class", "paths", "checks", "audited"],
            )

    schema = "doc_id long, text_hash long, class long, paths array<long>, checks binary, audited array<struct<text: int, shared: int, links: long>>"
    return documents.mapInArrow(run, schema)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The classes and checks of rows that stand together, which may begin in one batch and end in another."""
    names, place, checks = np.zeros(0, np.int64), np.zeros((0, 4), np.int64), np.zeros((0, CHECKS), np.uint8)
    for batch in batches:
        names = np.concatenate([names, batch.column("class").to_numpy()])
        place = np.concatenate([place, np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("tree", "node", "first", "second")], axis=1)])
        checks = np.concatenate([checks, np.frombuffer(b"".join(batch.column("checks").to_pylist()), np.uint8).reshape(-1, CHECKS)])
        edges = np.flatnonzero(np.append(True, (place[1:] != place[:-1]).any(axis=1))) if len(names) else np.zeros(1, int)
        for begin, end in zip(edges[:-1][np.diff(edges) > 1].tolist(), edges[1:][np.diff(edges) > 1].tolist()):
            yield names[begin:end], checks[begin:end]
        names, place, checks = names[edges[-1] :], place[edges[-1] :], checks[edges[-1] :]
    if len(names) > 1:
        yield names, checks


def _candidates(classes: DataFrame, depth: int, similarity: float) -> DataFrame:
    """Links (a, b) that connect all classes which share a node at this depth and may be similar."""
    least = int(CHECKS * (similarity - SLACK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, checks in _nodes(batches):
            group, left = np.arange(len(names)), np.arange(len(names))
            while len(left) > 1:
                alike = (checks[left] == checks[left[0]]).sum(axis=1)
                near = left[alike >= least]
                together = np.isin(group, group[near])
                group[together] = group[together].min()
                # What equals the leader closely has no partner that the leader lacks.
                left = left[1:][alike[1:] < CHECKS * (1 - SLACK / 4)]
            linked = np.flatnonzero(group != np.arange(len(names)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(names[group[linked]])], ["a", "b"])

    trees = classes.select("class", "checks", F.posexplode("paths").alias("tree", "path"))
    trees = trees.select("class", "checks", "tree", F.shiftrightunsigned("path", 8 * (DEPTH - depth)).alias("node"))
    crowded = trees.groupBy("tree", "node").agg(F.ceil(F.count(F.lit(1)) / STRIP).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (
        trees.join(stored(crowded), ["tree", "node"], "left")
        .withColumn("block", F.pmod(F.xxhash64("class"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("class", "checks", "tree", "node", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    )
    place = ("tree", "node", "first", "second")
    return placed.repartition(*place).sortWithinPartitions(*place).mapInArrow(run, "a long, b long")


def _compare(similarity: float):
    """Count partners within a block, or between two, and link those that belong together."""

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        first, second = key[1].as_py(), key[2].as_py()
        names, block, copies = (rows[c].to_numpy() for c in ("class", "block", "copies"))
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        shared = counts[column] > 1
        column, owner = (np.cumsum(counts > 1) - 1)[column[shared]], owner[shared]
        common, width = np.zeros((len(sets), len(sets)), np.float32), 4096
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            part = slice(*np.searchsorted(column, (begin, begin + width)))
            held = np.zeros((len(sets), width), np.float32)
            held[owner[part], column[part] - begin] = 1
            common += held @ held.T
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6 * common
        np.fill_diagonal(linked, False)
        if first != second:
            linked &= block[:, None] != block
        group = np.arange(len(sets))
        for i in np.flatnonzero(linked.any(axis=1)):
            together = np.isin(group, group[np.append(np.flatnonzero(linked[i]), i)])
            group[together] = group[together].min()
        return pa.table({"class": names, "partners": (linked @ copies).astype(np.int64), "root": names[group]})

    return run


def _shingles(documents: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, first = shingle_sets(words_of(batch.column("text")), size)
            sets = [hashes[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(sets, pa.binary())], ["class", "shingles"])

    return documents.mapInArrow(run, "class long, shingles binary")


def near_duplicates(documents: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """For each row of documents (doc_id, text), its group of near duplicates.

    Returns doc_id, text_hash (Spark's xxhash64 of the text), group_id (the smallest doc_id reachable
    by links, its own included), n_links (other rows linked directly) and kept, which is true for
    the row that stands for its group. Rows alike in id and text are all kept or all not.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    sketches = cut(_sketches(rows, size, _audit(rows, size, similarity)))
    audited = sketches.select(F.inline("audited")).groupBy("text", "shared").agg(F.sum("links").alias("links")).collect()
    depth = audited_depth({(r.text, r.shared): r.links for r in audited}, matching_depth(similarity, recall), recall)
    classes = sketches.where("class is not null").groupBy("class").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "text_hash")).alias("member"), F.first("paths").alias("paths"), F.first("checks").alias("checks")
    )
    found = connected_components(_candidates(classes, depth, similarity)).withColumnRenamed("id", "class")
    blocks = found.join(found.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")), "component")
    members = classes.select("class", "copies", "member.*").join(blocks.withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int")), "class")
    texts = rows.join(members, rows.doc_id.eqNullSafe(members.doc_id) & (rows.text_hash == members.text_hash)).select("class", "text")
    sets = _shingles(texts, size).dropDuplicates(["class"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = members.join(sets, "class").select("component", "class", "copies", "block", "shingles", other)
    compared = cut(
        placed.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
        .groupBy("component", "first", "second")
        .applyInArrow(_compare(similarity), "class long, partners long, root long")
    )
    partners = compared.groupBy("class").agg(F.sum("partners").alias("partners"))
    groups = connected_components(compared.select(F.col("class").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "class")
    known = (
        classes.select("class", "copies", "member")
        .join(partners, "class", "left")
        .join(groups, "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    kept = known.groupBy("component").agg(F.min("member").alias("first"))
    result = known.join(kept, "component").select("class", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"), "first")
    return (
        sketches.select("doc_id", "text_hash", "class")
        .join(result, "class", "left")
        .select(
            "doc_id",
            "text_hash",
            F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("group_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            (F.col("first").isNull() | F.struct("doc_id", "text_hash").eqNullSafe(F.col("first"))).alias("kept"),
        )
    )
