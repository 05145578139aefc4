"""Score documents by masked pseudo-likelihood: how well each word follows from its neighbours.

A small network sees the two words before and the two after a masked place and predicts the word in steps: first its
class, then, knowing the class, its cell within it. Both choices depend on the neighbours. Among the words of a cell, each
is as likely as its share of the cell in the whole corpus. The logarithms of these probabilities add up to a document's
score. The most frequent words have a class or a cell to themselves; how many words share a cell grows with the corpus.

Every word of the corpus is counted by itself, in a table that grows with the vocabulary and is joined to the words that
the model does not carry along. Counts cover all words of all documents, and so does training: in each round every task
trains a copy of the network on its part of the documents, and the copies are averaged by the words they saw. The rounds
together see each document once. Null and empty texts have no words, a score of 0 and no mean. A word that the corpus
lacks counts as seen once. Rows that repeat an id are scored by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from salesboard.llm.components import stored
from salesboard.llm.words import small_batches, words_of

BUCKETS, CLASSES, CELLS, HIDDEN = 1 << 16, 128, 64, 16
#: Places around the masked word that the network sees.
WINDOW = (-2, -1, 1, 2)
ROUNDS, STEP_WORDS, RATE = 2, 4096, 0.01
#: Most frequent words whose counts every task has at hand; the others are looked up in the table of all words.
AT_HAND = 1 << 16
#: Where the parts of the network end in its flat list of weights: what is seen at each place, a bias, the class's
#: weights and prior, and the cell's weights with what the class adds to them.
_SHAPES = ((len(WINDOW), CLASSES + 1, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,), (HIDDEN, CELLS), (CLASSES, HIDDEN))
_EDGES = np.cumsum([int(np.prod(s)) for s in _SHAPES])


@dataclass(frozen=True)
class WordModel:
    """classes holds the class of each bucket of hashes, totals the words in each cell of each class.

    words (word, n) counts every word of the corpus; known and counts are its AT_HAND most frequent ones, by hash.
    """

    classes: np.ndarray
    totals: np.ndarray
    weights: np.ndarray
    known: np.ndarray
    counts: np.ndarray
    words: DataFrame


def _parts(weights: np.ndarray) -> list[np.ndarray]:
    return [part.reshape(shape) for part, shape in zip(np.split(weights, _EDGES[:-1]), _SHAPES)]


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) % CELLS


def _neighbours(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The classes at each place of the window; CLASSES stands for places outside the text."""
    gap = max(WINDOW)
    at = np.arange(len(classes)) + gap * (1 + np.repeat(np.arange(len(first) - 1), np.diff(first)))
    padded = np.full(len(classes) + gap * (len(first) + 1), CLASSES)
    padded[at] = classes
    return np.stack([padded[at + place] for place in WINDOW])


def _softmax(chances: np.ndarray) -> np.ndarray:
    chances -= chances.max(axis=1, keepdims=True)
    np.exp(chances, out=chances)
    chances /= chances.sum(axis=1, keepdims=True)
    return chances


def _forward(weights: np.ndarray, shares: np.ndarray, near: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
    """For each masked word the hidden values and the probability of each class, then of each cell given its class.

    shares[class, cell] is the logarithm of the words there.
    """
    seen, bias, out, prior, inner, given = _parts(weights)
    basis = sum(seen[i][near[i]] for i in range(len(WINDOW))) + bias
    hidden, within = np.tanh(basis), np.tanh(basis + given[classes])
    return [hidden, _softmax(hidden @ out + prior), within, _softmax(within @ inner + shares[classes])]


def _slope(weights: np.ndarray, shares: np.ndarray, near: np.ndarray, classes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Gradient of the mean negative log-probability of the masked words."""
    hidden, error, within, inner_error = _forward(weights, shares, near, classes)
    row, count = np.arange(len(classes)), len(classes)
    error[row, classes] -= 1
    inner_error[row, cells] -= 1
    parts = _parts(weights)
    own = (inner_error @ parts[4].T) * (1 - within**2) / count
    back = (((error @ parts[2].T) * (1 - hidden**2)) / count + own).T.astype(np.float64)
    by = lambda keys, rows, size: np.stack([np.bincount(keys, row, size) for row in rows], axis=1).ravel()
    slopes = [*(by(near[i], back, CLASSES + 1) for i in range(len(WINDOW))), back.sum(axis=1), (hidden.T @ error).ravel() / count, error.sum(axis=0) / count]
    return np.concatenate([*slopes, (within.T @ inner_error).ravel() / count, by(classes, own.T.astype(np.float64), CLASSES)]).astype(np.float32)


def _count_words(documents: DataFrame) -> DataFrame:
    """(word, n) for every word of the corpus, by its 64-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, counts = np.unique(words_of(batch.column("text")).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return stored(documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))


def _add_up(words: DataFrame, place, size: int) -> np.ndarray:
    """Words of the corpus by a place that depends on their hash; there are `size` places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(sums, place(batch.column("word").to_numpy().view(np.uint64)), batch.column("n").to_numpy())
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums[seen])], ["place", "n"])

    table = words.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()  # `size` rows at most
    sums = np.zeros(size, np.int64)
    sums[table["place"].to_numpy()] = table["n"].to_numpy()
    return sums


def _classes(counts: np.ndarray) -> np.ndarray:
    """Half of the classes hold one frequent bucket each, the others about as many words as each other."""
    order, half = np.argsort(-counts, kind="stable"), CLASSES // 2
    classes = np.zeros(BUCKETS, np.int64)
    classes[order[:half]] = np.arange(half)
    weight = np.cumsum(counts[order[half:]] + 1.0)
    classes[order[half:]] = half + np.minimum((weight / weight[-1] * half).astype(np.int64), half - 1)
    return classes


def _train_round(documents: DataFrame, classes: np.ndarray, shares: np.ndarray, weights: np.ndarray, turn: int) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, mean, square, step, seen = weights.copy(), np.zeros_like(weights), np.zeros_like(weights), 0, 0
        for batch in small_batches(batches, "text"):
            words = words_of(batch.column("text").take(pa.array(np.arange(turn % min(ROUNDS, batch.num_rows), batch.num_rows, ROUNDS))))
            target, cells = classes[_buckets(words.hashes)], _cells(words.hashes)
            near = _neighbours(target, words.first)
            for begin in range(0, len(target), STEP_WORDS):
                part = slice(begin, begin + STEP_WORDS)
                slope, step = _slope(own, shares, near[:, part], target[part], cells[part]), step + 1
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                own -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
            seen += len(target)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own))), pa.array(own * float(seen), pa.float64()), pa.array(np.full(len(own), seen))], ["place", "total", "seen"])

    trained = documents.select("text").mapInArrow(run, "place long, total double, seen long")
    table = trained.groupBy("place").agg((F.sum("total") / F.sum("seen")).alias("weight")).toArrow()  # the network's size
    merged = weights.copy()
    merged[table["place"].to_numpy()] = table["weight"].to_numpy()
    return merged


def train_word_model(documents: DataFrame) -> WordModel:
    """Learn from every text of documents (text)."""
    words = _count_words(documents)
    counts = _add_up(words, _buckets, BUCKETS)
    classes = _classes(counts)
    totals = _add_up(words, lambda hashes: classes[_buckets(hashes)] * CELLS + _cells(hashes), CLASSES * CELLS).reshape(CLASSES, CELLS)
    held = totals.sum(axis=1) + 1.0
    weights = np.random.default_rng(0).normal(0, 0.1, _EDGES[-1]).astype(np.float32)
    weights[_EDGES[2] : _EDGES[3]] = np.log(held / held.sum())
    for turn in range(ROUNDS):
        weights = _train_round(documents, classes, _shares(totals), weights, turn)
    known = words.orderBy(F.desc("n"), "word").limit(AT_HAND).toArrow()
    order = np.argsort(hashes := known["word"].to_numpy().view(np.uint64))
    return WordModel(classes, totals, weights, hashes[order], known["n"].to_numpy()[order], words)


def _shares(totals: np.ndarray) -> np.ndarray:
    return np.log(totals + 1e-3).astype(np.float32)


def score_documents(documents: DataFrame, model: WordModel) -> DataFrame:
    """For each row of documents (doc_id, text): n_words, log_likelihood (natural logarithm) and its mean a word."""
    classes, totals, weights, known, counts = model.classes, model.totals, model.weights, model.known, model.counts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with what is known of its score, then its words that are to be looked up."""
        row, shares = TaskContext.get().partitionId() << 40, _shares(totals)
        for batch in small_batches(batches, "text"):
            words = words_of(batch.column("text"))
            target, cells = classes[_buckets(words.hashes)], _cells(words.hashes)
            found = -np.log(np.maximum(totals[target, cells], 1.0))
            near = _neighbours(target, words.first)
            for begin in range(0, len(target), STEP_WORDS):
                part = slice(begin, begin + STEP_WORDS)
                _, chances, _, inner = _forward(weights, shares, near[:, part], target[part])
                at = np.arange(len(chances))
                found[part] += np.log(chances[at, target[part]] + 1e-30) + np.log(inner[at, cells[part]] + 1e-30)
            place = np.searchsorted(known, words.hashes).clip(max=max(len(known) - 1, 0))
            at_hand = known[place] == words.hashes if len(known) else np.zeros(len(place), bool)
            found[at_hand] += np.log(counts[place[at_hand]])
            total, count = np.diff(np.concatenate([[0], np.cumsum(found)])[words.first]), np.diff(words.first)
            numbers = row + np.arange(batch.num_rows)
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers), batch.column("doc_id"), pa.array(count), pa.array(total), pa.nulls(len(count), pa.int64())], ["row", "doc_id", "n_words", "total", "word"]
            )
            rare = np.flatnonzero(~at_hand)
            empty = pa.nulls(len(rare), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers[words.texts()[rare]]), empty, empty, pa.nulls(len(rare), pa.float64()), pa.array(words.hashes[rare].view(np.int64))], ["row", "doc_id", "n_words", "total", "word"]
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    scored = stored(rows.mapInArrow(run, "row long, doc_id long, n_words long, total double, word long"))
    rare = scored.where("word is not null").join(model.words, "word", "left").groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(1)))).alias("rest"))
    total = F.col("total") + F.coalesce("rest", F.lit(0.0))
    return scored.where("word is null").join(rare, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood")
    )
