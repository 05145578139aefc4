"""Tell the language of texts by cross-parsing: how few phrases of a language's own text make up the document.

1. For each language, a bounded sample of labelled text becomes a suffix automaton, which knows every passage
   of the sample.
2. A document is parsed from left to right into phrases, each the longest passage that the automaton knows.
   Foreign text falls into many short phrases, text of the same language into few long ones.
3. Naming a phrase takes the logarithm of the sample's length in bits. The language that needs the fewest bits
   wins; the score is its probability if every language's bits were a true code length.

Only letters count, in lower case, with one space for whatever stands between them. Texts are parsed in pieces of PIECE
bytes side by side, and every piece counts. Null texts and texts without a letter are `und` with score 0, and so are
all texts when nothing is labelled. Ties go to the language that sorts first. Repeated rows are predicted alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from salesboard.llm.components import stored
from salesboard.llm.words import small_batches, text_bytes

#: Labelled documents of a language that are looked at, and bytes of their text that its automaton knows, at most.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 400, 20_000
#: Characters of a sampled passage. No phrase is longer, so text that two languages share verbatim says little.
PASSAGE = 40
#: What stands between sampled passages: no text has it.
BORDER = b"\n"
PIECE = 1024
UNKNOWN = "und"


def letters_only(text: Column) -> Column:
    """Lower-case letters, with one space between words."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of each state, by byte; state 0 is the start, and every path spells a passage of the text."""
    steps, suffix, length, last = [{}], [-1], [0], 0
    for byte in text:
        new = len(steps)
        steps.append({})
        suffix.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and byte not in steps[at]:
            steps[at][byte] = new
            at = suffix[at]
        if at >= 0:
            old = steps[at][byte]
            if length[at] + 1 == length[old]:
                suffix[new] = old
            else:  # the shorter passages that end in `old` get a state of their own
                copy = len(steps)
                steps.append(dict(steps[old]))
                suffix.append(suffix[old])
                length.append(length[at] + 1)
                while at >= 0 and steps[at].get(byte) == old:
                    steps[at][byte] = copy
                    at = suffix[at]
                suffix[old] = suffix[new] = copy
        last = new
    return steps


@dataclass(frozen=True)
class LanguageModel:
    """The automata of all languages in one table.

    steps[state, code] is twice the next state, and one more where a new phrase begins. codes gives each byte its
    column; column 0 is for bytes that no sample has. starts and bits are each language's first state, and the bits
    that a phrase takes.
    """

    languages: list[str]
    codes: np.ndarray
    steps: np.ndarray
    starts: np.ndarray
    bits: np.ndarray

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """The number of phrases that each text (already of letters only) has in each language."""
        data, offsets = text_bytes(texts)
        pieces = -(-np.diff(offsets) // PIECE)
        text = np.repeat(np.arange(len(texts)), pieces)
        begin = offsets[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        size = np.minimum(begin + PIECE, offsets[text + 1]) - begin
        order = np.argsort(-size, kind="stable")
        text, begin, size = text[order], begin[order], size[order]
        codes, width = self.codes[data], self.steps.shape[1]
        flat = self.steps.ravel()
        state = np.repeat(self.starts[:, None], len(text), axis=1)
        count = np.zeros(state.shape, np.int32)
        lanes = np.searchsorted(-size, -np.arange(PIECE), "left")  # pieces that are longer than so many bytes
        for i in range(int(size[0]) if len(size) else 0):
            live = lanes[i]
            found = flat[state[:, :live] * width + codes[begin[:live] + i]]
            count[:, :live] += found & 1
            state[:, :live] = found >> 1
        return np.stack([np.bincount(text, row, len(texts)) for row in count], axis=1)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each text's language, and its probability."""
        bits = self.phrases(texts) * self.bits
        best = bits.argmin(axis=1)
        return best, 1 / np.exp2(np.clip(bits.min(axis=1, keepdims=True) - bits, -1000, 0)).sum(axis=1)


def train_language_model(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, sample_bytes: int = SAMPLE_BYTES) -> LanguageModel | None:
    """Learn from labelled (text, lang); rows without a language or a letter are left out. None if nothing is left.

    The table of steps takes about 5 MB for each language.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("place"))
    first = lambda limit, *order: F.row_number().over(Window.partitionBy("lang").orderBy(*order)) <= limit
    # Only about twice the sample is ever shuffled, however many documents a language has and however often they repeat.
    share = stored(rows.groupBy("lang").agg((2 * sample_documents / F.approx_count_distinct("place")).alias("share")))
    near = rows.join(share, "lang").where(F.shiftrightunsigned("place", 1) / 2.0**63 < F.col("share")).dropDuplicates(["lang", "place"])
    chosen = near.withColumn("near", first(sample_documents, "place")).where("near")
    passages = chosen.select("lang", "place", F.posexplode(F.regexp_extract_all(letters_only(F.col("text")), F.lit(rf"(?s).{{1,{PASSAGE}}}"), F.lit(0))).alias("part", "text"))
    passages = passages.withColumn("near", first(-(-sample_bytes // PASSAGE), F.xxhash64("place", "part"), "place", "part")).where("near")
    table = passages.select("lang", "text").orderBy("lang", F.xxhash64("text"), "text").toArrow().to_pylist()  # the bounded sample
    samples: dict[str, bytes] = {}
    for row in table:
        samples[row["lang"]] = samples.get(row["lang"], b"") + row["text"].encode() + BORDER
    if not samples:
        return None
    samples = {language: text[:sample_bytes] for language, text in samples.items()}
    codes = np.zeros(256, np.int64)
    seen = sorted(set(b"".join(samples.values())))
    codes[seen] = np.arange(1, len(seen) + 1)
    tables, starts = [], []
    for text in samples.values():
        automaton, start = suffix_automaton(text), sum(len(t) for t in tables)
        first = np.full(len(seen) + 1, start, np.int32)
        first[codes[list(automaton[0])]] = [start + x for x in automaton[0].values()]
        steps = np.tile(2 * first + 1, (len(automaton), 1))
        for state, ways in enumerate(automaton[1:], 1):
            steps[state, codes[list(ways)]] = [2 * (start + x) for x in ways.values()]
        tables.append(steps)
        starts.append(start)
    return LanguageModel(list(samples), codes, np.concatenate(tables), np.array(starts), np.array([np.log2(len(text)) for text in samples.values()]))


def predict_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of documents (doc_id, text)."""
    if model is None:
        return documents.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = pa.array([*known.languages, UNKNOWN])
        for batch in small_batches(batches, "text"):
            best, score = known.predict(batch.column("text"))
            empty = np.diff(text_bytes(batch.column("text"))[1]) == 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), names.take(pa.array(np.where(empty, len(known.languages), best))), pa.array(np.where(empty, 0.0, score))],
                ["doc_id", "lang_pred", "score"],
            )

    letters = F.when(F.col("text").rlike(r"\p{L}"), letters_only(F.col("text")))
    return documents.select(F.col("doc_id").cast("long"), letters.alias("text")).mapInArrow(run, "doc_id long, lang_pred string, score double")
