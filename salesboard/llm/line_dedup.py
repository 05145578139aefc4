"""Remove lines and passages that repeat anywhere in the corpus, keeping the first occurrence of each.

Lines are compared by a digest of their words, whatever their case, spacing and punctuation. Long lines
are first cut into pieces of about seven words. The words themselves decide where to cut, so a passage
falls into the same pieces in every text, also where it begins or ends within a line. Short lines in a
row, as in verse or lists, are cut like one long line, but only between lines. A few words that stand
alone between long lines count as repeated where the words around them are the same too.

A repeated stretch goes if it consists of whole lines, or has at least `least_passage` words; shorter
phrases recur by chance, as do lines of fewer than `least_words` words. The first and last few words of
a passage within a line may stay, since they share a piece with other text. The occurrence that stays
is the one in the smallest doc_id, and the earliest within it. Offsets count code points of the original
text, the end exclusive and with the line break. Null texts stay null, texts may become empty, and rows
alike in id and text count as one document with one result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesboard.llm.words import MULTIPLIER, mix, small_batches, text_bytes, words_of

#: A line is cut before a word whose hash, with the word before, is the smallest among so many on each side.
REACH = 3
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
#: Characters that count as words, and letters of which four do, in scripts without spaces.
CHARACTERS, LETTERS = re.compile("[\u3000-\u9fff]"), re.compile("[\u0e00-\u0eff\u1000-\u107f\u1780-\u17ff]")


def _cuts(hashes: np.ndarray) -> np.ndarray:
    """Whether a piece may begin at each word, judged by the words around it."""
    pairs = mix(hashes * np.uint64(MULTIPLIER) + np.concatenate([hashes[:1], hashes[:-1]]))
    cut = np.ones(len(pairs), bool)
    for step in range(1, REACH + 1):
        cut[step:] &= pairs[step:] < pairs[:-step]
        cut[:-step] &= pairs[:-step] <= pairs[step:]
    return cut


def _pieces(texts: pa.Array, least_words: int) -> tuple[np.ndarray, ...]:
    """(text, start, end, digest, check) of every piece of the lines, short ones in a row taken together."""
    data, offsets = text_bytes(texts)
    words = words_of(texts, unspaced=True)
    lines = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))  # where each begins, and the end
    opening = np.searchsorted(words.starts, lines)
    short = np.diff(opening) < least_words
    units = np.delete(lines, 1 + np.flatnonzero(short[1:] & short[:-1] & ~np.isin(lines[1:-1], offsets)))
    first = np.searchsorted(words.starts, units)
    unit = np.repeat(np.arange(len(units) - 1), np.diff(first))
    at = np.arange(len(unit))
    margin = max(least_words, REACH + 1)
    begins = at == first[unit]
    cut = np.flatnonzero(_cuts(words.hashes) & (at - first[unit] >= margin) & (first[unit + 1] - at >= margin))
    line = np.searchsorted(opening, cut, "right") - 1
    begins[np.where(short[line], opening[line], cut)] = True
    places, filled = words.starts.copy(), short & (np.diff(opening) > 0)
    places[opening[:-1][filled]] = lines[:-1][filled]
    begin = np.flatnonzero(begins)
    end = np.append(begin, len(unit))[1:]
    start = np.where(begin == first[unit[begin]], units[unit[begin]], places[begin])
    stop = np.where(end == first[unit[begin] + 1], units[unit[begin] + 1], places[np.minimum(end, len(unit) - 1)])
    text = words.texts()[begin]
    alone = np.diff(first)[unit[begin]] < least_words
    since = np.where(alone, np.maximum(begin - least_words, words.first[text]), begin)
    until = np.where(alone, np.minimum(end + least_words, words.first[text + 1]), end)
    digest, check = words.spans(since, until)
    digest[alone] = ~digest[alone]  # equals no piece that goes by its own words
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    before = points[offsets[text]]
    found = text, points[start] - before, points[stop] - before, digest.view(np.int64), check.view(np.int64)
    told = ~alone | (until - since >= 2 * least_words)
    return tuple(x[told] for x in found)


def _length(text: str) -> int:
    """Words of a text, also in scripts without spaces."""
    return len(text.split()) + (0 if text.isascii() else len(CHARACTERS.findall(text)) + len(LETTERS.findall(text)) // 4)


def _repeats(text: str, spans: list[dict], least_words: int, least_passage: int) -> list[dict]:
    """Those repeated pieces that form whole lines or long passages with their neighbours."""
    kept, at = [], 0
    while at < len(spans):
        after = at + 1
        while after < len(spans) and spans[after]["start"] == spans[after - 1]["end"]:
            after += 1
        begin, end = spans[at]["start"], spans[after - 1]["end"]
        if (length := _length(text[begin:end])) < least_passage:
            if begin and text[begin - 1] != "\n":
                begin = text.find("\n", begin, end) + 1 or end
            if end < len(text):
                end = text.rfind("\n", begin, end) + 1
        if length >= least_words or len(WORD.findall(text, begin, end)) >= least_words:
            kept += [s for s in spans[at:after] if begin <= s["start"] and s["end"] <= end]
        at = after
    return kept


def remove_repeated_lines(documents: DataFrame, least_words: int = 5, least_passage: int = 16) -> DataFrame:
    """documents (doc_id, text, ...) with shortened texts, and `removed` added.

    `removed` lists (start, end, first_doc_id) for each piece taken out, in order: where it stood, and
    the document that keeps it; it is null where nothing went. An existing column of that name is replaced.
    """
    documents = documents.drop("removed").withColumn("doc_id", F.col("doc_id").cast("long"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            text, *values = _pieces(batch.column("text"), least_words)
            owners = [batch.column(name).take(pa.array(text)) for name in ("doc_id", "text_hash")]
            yield pa.RecordBatch.from_arrays([*owners, *map(pa.array, values)], ["doc_id", "text_hash", "start", "end", "digest", "check"])

    pieces = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        cut, "doc_id long, text_hash long, start long, end long, digest long, check long"
    )
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "start").alias("place")
    firsts = pieces.groupBy("digest", "check").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")
    removed = (
        pieces.join(firsts, ["digest", "check"])
        .where(~F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "start").eqNullSafe(F.col("first")))
        .groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
        .agg(F.array_sort(F.collect_set(F.struct("start", "end", F.col("first.doc_id").alias("first_doc_id")))).alias("removed"))
    )
    joined = documents.join(removed, documents.doc_id.eqNullSafe(F.col("__id")) & (F.xxhash64(documents.text) == F.col("__hash")), "left").drop("__id", "__hash")
    schema = StructType([StructField("text", StringType()) if f.name == "text" else f for f in joined.schema.fields])

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts, removed = batch.column("text").to_pylist(), batch.column("removed").to_pylist()
            for row, spans in enumerate(removed):
                removed[row] = spans = _repeats(texts[row], spans, least_words, least_passage) or None if spans else None
                if spans:
                    edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(texts[row])]
                    texts[row] = "".join(texts[row][a:b] for a, b in zip(edges[::2], edges[1::2]))
            for name, values in (("text", texts), ("removed", removed)):
                at = batch.schema.get_field_index(name)
                kind = pa.string() if name == "text" else batch.schema.field(at).type
                batch = batch.set_column(at, name, pa.array(values, kind))
            yield batch

    return joined.mapInArrow(shorten, schema)
