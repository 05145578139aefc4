"""Find the words of documents that also stand in benchmark items.

A window is a run of `window` consecutive words of an item; an item with fewer words is one
window. Every occurrence of a window in a document is found, by winnowing: both sides keep the
smallest k-gram hash of each window, so equal windows keep equal fingerprints. Documents look
their fingerprints up in a bitmap of fixed size made from the items, and the few windows that
pass are extended to whole windows and joined with the items' windows.

Null and empty texts have no words: such documents are clean, such items match nothing. Repeated
document rows each get their own result row. Repeated items count once per item id; items whose
id is null count as no item, though their words are still hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from salesboard.llm.words import Words, mix, small_batches, words_of

#: Words of the k-grams whose smallest hash stands for a window.
GRAM = 5
#: The bitmap of item fingerprints has 2 ** BITS bits (4 MB), whatever the number of items.
BITS = 25


def _fingerprints(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of `length` words: where it begins, and the smallest hash of its k-grams."""
    if length <= GRAM:
        hashes, at = words.runs(length)
        return at, mix(hashes + np.uint64(length))
    hashes, grams_at = words.runs(GRAM)
    _, at = words.runs(length)
    full = np.zeros(len(words.hashes), np.uint64)
    full[grams_at] = hashes
    smallest = full[at]
    for i in range(1, length - GRAM + 1):
        np.minimum(smallest, full[at + i], out=smallest)
    return at, smallest


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """(item_id, length, hash, fingerprint) for each window of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = words_of(batch.column("text"))
            sizes, owner = np.diff(words.first), words.texts()
            for length in np.unique(np.minimum(sizes[sizes > 0], window)):
                hashes, at = words.runs(int(length))
                _, prints = _fingerprints(words, int(length))
                own = np.minimum(sizes[owner[at]], window) == length
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("item_id").take(pa.array(owner[at][own])),
                        pa.array(np.full(own.sum(), length, np.int32)),
                        pa.array(hashes[own].view(np.int64)),
                        pa.array(prints[own].view(np.int64)),
                    ],
                    ["item_id", "length", "hash", "fingerprint"],
                )

    return items.mapInArrow(run, "item_id string, length int, hash long, fingerprint long").distinct()


def _bitmap(windows: DataFrame) -> np.ndarray:
    """One bit for each fingerprint, by its highest BITS bits."""
    place = F.shiftrightunsigned("fingerprint", 64 - BITS)
    cells = (
        windows.select(F.shiftright(place, 6).alias("cell"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        .groupBy("cell")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
        .toArrow()  # 2 ** (BITS - 6) rows at most
    )
    bits = np.zeros(1 << (BITS - 6), np.int64)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bits.view(np.uint8)


def _document_windows(documents: DataFrame, bitmap: np.ndarray, lengths: list[int]) -> DataFrame:
    """(doc_id, n_words, windows): the windows whose fingerprint some item may share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = words_of(batch.column("text"))
            owner, found = words.texts(), []
            for length in lengths:
                at, prints = _fingerprints(words, length)
                fresh = np.ones(len(prints), bool)
                fresh[1:] = prints[1:] != prints[:-1]
                place = prints[fresh] >> np.uint64(64 - BITS)
                hit = (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
                at = at[(hit > 0)[np.cumsum(fresh) - 1]] if len(at) else at
                if len(at):
                    hashes = np.zeros(len(at), np.uint64)
                    for begin in range(0, len(at), 1 << 16):
                        part = at[begin : begin + (1 << 16)]
                        rows = Words(words.hashes[part[:, None] + np.arange(length)].ravel(), np.arange(len(part) + 1) * length)
                        hashes[begin : begin + len(part)] = rows.runs(length)[0]
                    found.append((owner[at], at - words.first[owner[at]], np.full(len(at), length), hashes))
            doc, start, length, hashes = map(np.concatenate, zip(*found)) if found else np.zeros((4, 0), np.int64)
            order = np.argsort(doc, kind="stable")
            struct = pa.StructArray.from_arrays(
                [pa.array(start[order].astype(np.int32)), pa.array(length[order].astype(np.int32)), pa.array(hashes[order].astype(np.uint64).view(np.int64))],
                ["start", "length", "hash"],
            )
            offsets = np.searchsorted(doc[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(offsets), struct)],
                ["doc_id", "text_hash", "n_words", "windows"],
            )

    schema = "doc_id long, text_hash long, n_words long, windows array<struct<start:int,length:int,hash:long>>"
    return documents.mapInArrow(run, schema)


def find_benchmark_overlap(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """For each row of documents (doc_id, text), the words hit by windows of items (item_id, text).

    Returns doc_id, text_hash (Spark's xxhash64 of the text), n_words, n_hit, item_ids (sorted as strings) and contaminated.
    """
    windows = _item_windows(items.select(F.col("item_id").cast("string"), "text"), window)
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())  # window values at most
    found = _document_windows(documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")), _bitmap(windows), lengths)
    # Rows that are alike in all of these have the same result; copies brings them back.
    rows = found.groupBy("doc_id", "text_hash", "n_words", "windows").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("row_key", F.xxhash64("doc_id", "text_hash"))
    near = rows.select("doc_id", "text_hash", "n_words", "copies", "row_key", F.explode_outer("windows").alias("w")).select(
        "doc_id",
        "text_hash",
        "n_words",
        "copies",
        "row_key",
        "w.start",
        F.coalesce("w.length", F.lit(0)).alias("length"),  # a document without windows keeps one row, which matches nothing
        F.coalesce("w.hash", "row_key").alias("hash"),
    )
    joined = near.join(windows.select("hash", "length", "item_id", F.lit(True).alias("matched")), ["hash", "length"], "left")
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.when(F.col("matched"), F.struct("start", (F.col("start") + F.col("length")).alias("end"))))),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")),
        lambda done, w: F.struct(
            (done.words + F.greatest(F.lit(0), w.end - F.greatest(done.reach, w.start))).alias("words"),
            F.greatest(done.reach, w.end).alias("reach"),
        ),
        lambda done: done.words.cast("long"),
    )
    return (
        joined.groupBy("doc_id", "text_hash", "n_words", "copies", "row_key")
        .agg(covered.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select("doc_id", "text_hash", "n_words", "n_hit", "item_ids", (F.col("n_hit") > 0).alias("contaminated"))
    )
