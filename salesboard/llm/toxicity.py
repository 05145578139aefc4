"""Score whole texts for toxicity with a classifier that learns from weak voters.

1. Terms (whole words and word beginnings) that stand mostly in toxic labelled texts become a
   lexicon. Each term is a voter of its own and votes "toxic" on the texts that hold it; a further
   voter says "clean" where no term stands, and pattern voters watch for shouting.
2. A generative label model estimates how often each voter is right, and how strongly voters
   agree beyond what the class explains; the votes of correlated voters count for less. It starts
   from the labels, and expectation maximisation refines it on all sampled texts.
3. A logistic regression over the presence of terms learns the posterior labels.

Only text enters a score. Null and empty texts have no terms and get the score of such texts.
The sample of labelled rows is bounded by `sample`; scoring covers every row and whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salesboard.llm.words import small_batches, text_bytes, words_of

#: Labelled rows that the model learns from at most.
SAMPLE = 20_000
#: Bytes of a word's beginning that count as a term of their own, for inflected words.
PREFIX = 4
#: A lexicon term stands in this many toxic texts at least, and this many times as often as in clean ones.
LEAST_TEXTS, LEAST_RATIO = 3, 8.0
#: Its log-likelihood ratio grows with the number of terms tried, since some stand out by chance.
CHANCE_TERMS_PER_TEXT = 0.1
#: Share of capital letters, and of exclamation marks, from which the pattern voters vote.
SHOUTING, EXCLAIMING = 0.5, 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """terms is sorted; weights[i] belongs to terms[i]."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        text, term = _known_terms(texts, self.terms)
        return _sigmoid(np.bincount(text, self.weights[term], len(texts)) + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _all_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) for every word and every word beginning."""
    words = words_of(texts, PREFIX)
    return np.tile(words.texts(), 2), np.concatenate([words.hashes, words.prefixes])


def _known_terms(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, position in terms), once for each known term of each text."""
    text, term = _all_terms(texts)
    if not len(terms) or not len(term):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.searchsorted(terms, term).clip(max=len(terms) - 1)
    known = terms[at] == term
    pairs = np.unique(text[known] * len(terms) + at[known])
    return pairs // len(terms), pairs % len(terms)


def _patterns(texts: pa.Array) -> np.ndarray:
    """Whether each text shouts, and whether it is full of exclamation marks."""
    data, offsets = text_bytes(texts)
    total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
    capital, small = total((data >= 65) & (data <= 90)), total((data >= 97) & (data <= 122))
    marks = total(data == 33)
    return np.stack([capital > SHOUTING * np.maximum(capital + small, 1), marks > EXCLAIMING * np.maximum(np.diff(offsets), 1)], axis=1)


def _choose_terms(text: np.ndarray, term: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Positions of the terms that explain toxic texts which the terms before them leave unexplained.

    Each term found in a text halves what is left to explain there. Words that only accompany the
    telling ones thus drop out. Terms tried by chance grow with the texts, and so does the evidence asked for.
    """
    base, left, chosen = toxic.mean(), (toxic == 1).astype(float), []
    least = math.log(len(toxic) * CHANCE_TERMS_PER_TEXT)
    order = np.argsort(term, kind="stable")
    first = np.searchsorted(term[order], np.arange(len(clean) + 1))
    while len(clean):
        explained = np.bincount(term, left[text], len(clean))
        share = np.clip(explained / (explained + clean + 1e-9), 1e-9, 1)
        evidence = explained * np.log(share / base) + clean * np.log((1 - share + 1e-9) / (1 - base))
        evidence[(share <= base) | np.isin(np.arange(len(clean)), chosen)] = 0
        best = int(evidence.argmax())
        if evidence[best] <= max(least, 0):  # with few texts, nothing is asked for but that a term explains something
            break
        chosen.append(best)
        left[text[order[first[best] : first[best + 1]]]] /= 2
    return np.sort(np.array(chosen, np.int64))


def _label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Posterior probability of class 1 for each row of 0/1 votes.

    rates[c, j] is how often voter j votes on texts of class c. Voters that vote together more than
    their rates explain share their weight.
    """
    posterior = np.where(labels == 1, 0.95, 0.05)
    for _ in range(rounds):
        weight = np.stack([1 - posterior, posterior])
        prior = (weight.sum(axis=1) + 1) / (len(votes) + 2)
        rates = (weight @ votes + 0.5) / (weight.sum(axis=1, keepdims=True) + 1)
        rest = votes - posterior[:, None] * rates[1] - (1 - posterior[:, None]) * rates[0]
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        together = np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread))
        share = 1 / np.maximum(1, np.where(together > 0.1, together, 0).sum(axis=0))
        log_odds = np.log(prior[1] / prior[0]) + (
            votes * (np.log(rates[1] / rates[0]) * share) + (1 - votes) * (np.log((1 - rates[1]) / (1 - rates[0])) * share)
        ).sum(axis=1)
        posterior = _sigmoid(log_odds + np.where(labels == 1, 2.0, -2.0))  # a label is one more voter, right 7 times in 8
    return posterior


def _regression(text: np.ndarray, term: np.ndarray, shape: tuple[int, int], target: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps (Adam) with a small penalty on weights."""
    weights, mean, square = np.zeros(shape[1] + 1), np.zeros(shape[1] + 1), np.zeros(shape[1] + 1)
    for step in range(1, steps + 1):
        error = _sigmoid(np.bincount(text, weights[term], shape[0]) + weights[-1]) - target
        slope = np.append(np.bincount(term, error[text], shape[1]), error.sum()) / shape[0]
        slope[:-1] += 1e-5 * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _term_counts(labelled: DataFrame) -> DataFrame:
    """(term, toxic, clean): the number of labelled texts of either kind that hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            text, term = _all_terms(batch.column("text"))
            order = np.lexsort((text, term))
            text, term = text[order], term[order]
            fresh = np.ones(len(term), bool)
            fresh[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
            terms, at = np.unique(term[fresh], return_inverse=True)
            toxic = np.bincount(at, batch.column("toxic").to_numpy(zero_copy_only=False)[text[fresh]], len(terms)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms.view(np.int64)), pa.array(toxic), pa.array(np.bincount(at, minlength=len(terms)) - toxic)], ["term", "toxic", "clean"]
            )

    return labelled.mapInArrow(run, "term long, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def train_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from documents (doc_id, text) whose id is in labels (doc_id, toxic 0 or 1).

    Rows without a label are left out. Without toxic examples every text scores near 0.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # `sample` rows of two numbers at most
    totals = labelled.groupBy("toxic").count().toArrow().to_pylist()
    n_toxic = sum(row["count"] for row in totals if row["toxic"] == 1)
    n_clean = sum(row["count"] for row in totals if row["toxic"] == 0)
    if not n_toxic:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -4.0)
    odds = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / (n_clean + 1))
    lexicon = _term_counts(labelled).where((F.col("toxic") >= LEAST_TEXTS) & (odds >= LEAST_RATIO)).orderBy("term").toArrow()
    terms, clean = lexicon["term"].to_numpy().view(np.uint64), lexicon["clean"].to_numpy()
    order = np.argsort(terms)
    terms, clean = terms[order], clean[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            text, term = _known_terms(batch.column("text"), terms)
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            patterns = _patterns(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("toxic"),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(term.astype(np.int32))),
                    pa.array(patterns[:, 0]),
                    pa.array(patterns[:, 1]),
                ],
                ["toxic", "terms", "shouts", "exclaims"],
            )

    rows = labelled.mapInArrow(run, "toxic int, terms array<int>, shouts boolean, exclaims boolean").toArrow()  # the sample
    known = rows["terms"].combine_chunks()
    known = known.combine_chunks() if isinstance(known, pa.ChunkedArray) else known
    term = known.flatten().to_numpy()
    text = np.repeat(np.arange(len(rows)), known.value_lengths().to_numpy(zero_copy_only=False))
    truth = rows["toxic"].to_numpy()
    chosen_terms = _choose_terms(text, term, clean, truth)
    kept = np.isin(term, chosen_terms)
    text, term, terms = text[kept], np.searchsorted(chosen_terms, term[kept]), terms[chosen_terms]
    votes = np.zeros((len(rows), len(terms) + 3))
    votes[text, term] = 1
    votes[:, -3] = np.bincount(text, minlength=len(rows)) == 0
    votes[:, -2] = rows["shouts"].to_numpy()
    votes[:, -1] = rows["exclaims"].to_numpy()
    posterior = _label_model(votes, truth)
    weights, bias = _regression(text, term, (len(rows), len(terms)), posterior)
    return ToxicityModel(terms, weights, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the column `into`, the probability that the text is toxic; a column of that name is replaced."""
    rest = documents.drop(into)
    schema = StructType([*rest.schema.fields, StructField(into, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column(text)))], [*batch.schema.names, into])

    return rest.mapInArrow(run, schema)
