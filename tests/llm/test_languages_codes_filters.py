"""Language, vector codes and the filter audit, each against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesboard.llm import language, vector_codes
from salesboard.llm.filter_audit import REPEATED, audit_filters, failure_counts, shapley_weights, text_filters
from salesboard.llm.language import LanguageModel, predict_language, suffix_automaton, train_language_model

SYLLABLES = {"aa": "ka ti mo ru sen pol", "bb": "zhe wof quil drax ume bly", "cc": "жа мо ки ру тен соль"}


def speech(name, seed, words):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice(SYLLABLES[name].split()) for _ in range(rnd.randint(1, 3))) for _ in range(words))


def phrases(sample, text):
    """Longest passages of the sample, from left to right."""
    count = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        count, at = count + 1, end
    return count


def test_phrases_equal_a_plain_search(monkeypatch):
    monkeypatch.setattr(language, "PIECE", 50)
    sample, texts = b"banana bandana\ncabana", ["", "banana", "ban", "xyz", "bandana cabana bananas", "a" * 120]
    codes = np.zeros(256, np.int64)
    seen = sorted(set(sample))
    codes[seen] = np.arange(1, len(seen) + 1)
    automaton = suffix_automaton(sample)
    steps = np.ones((len(automaton), len(seen) + 1), np.int32)
    steps[:, codes[list(automaton[0])]] = 2 * np.array(list(automaton[0].values())) + 1
    for state, ways in enumerate(automaton[1:], 1):
        steps[state, codes[list(ways)]] = 2 * np.array(list(ways.values()), int)
    model = LanguageModel(["x"], codes, steps, np.array([0]), np.array([1.0]))
    expected = [sum(phrases(sample, t.encode()[i : i + 50]) for i in range(0, len(t), 50)) for t in texts]
    assert model.phrases(pa.array(texts))[:, 0].tolist() == expected


def test_languages_of_held_out_texts(spark):
    learnt = [(speech(name, i, 40), name) for name in SYLLABLES for i in range(30)]
    learnt += [(speech("aa", 0, 40), "aa")] * 50 + [(None, "aa"), ("", "bb"), ("123", "cc"), (speech("aa", 1, 9), None)]
    model = train_language_model(spark.createDataFrame(learnt, "text string, lang string"))
    asked = [(i, speech(name, 1000 + i, 1 + i * i), name) for i, name in enumerate([*SYLLABLES] * 8)]
    asked += [(100, None, "und"), (101, "", "und"), (102, "12 !?", "und"), (103, speech("bb", 7, 40_000).upper(), "bb"), (103, speech("bb", 7, 40_000).upper(), "bb")]
    got = predict_language(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model).collect()
    assert sorted((r["doc_id"], r["lang_pred"]) for r in got) == sorted((i, name) for i, _, name in asked)
    assert all(0 <= r["score"] <= 1 for r in got)


def test_nothing_labelled_is_no_language(spark):
    rows = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    model = train_language_model(rows)
    assert [tuple(r) for r in predict_language(rows, model).collect()] == [(1, "und", 0.0)]
    assert predict_language(rows.limit(0), model).count() == 0


def plain_codes(rows):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = [(i, [int(np.floor(np.float64(x) * 256)) for x in v], label) for i, v, label in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda row: row[0])
    points = np.array([v for _, v, _ in kept]).reshape(len(kept), vector_codes.PARTS, -1)
    books = points[:64].transpose(1, 0, 2).copy()
    for step in range(3):
        gaps = ((points[:, :, None] - books[None]) ** 2).sum(axis=-1)
        codes = gaps.argmin(axis=-1)
        for part, entry in np.ndindex(books.shape[:2]) if step < 2 else ():
            if (mine := points[codes[:, part] == entry, part]).size:
                books[part, entry] = mine.sum(axis=0) // len(mine)
    errors, sums = gaps.min(axis=-1).sum(axis=1).tolist(), Counter()
    for (_, _, label), error in zip(kept, errors):
        sums[label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((i, bytes(code.astype(np.uint8)).hex(), error, sums[label], digest) for (i, _, label), code, error in zip(kept, codes, errors))


@pytest.mark.parametrize("count", [1, 40, 700])
def test_vector_codes_equal_plain_ones(spark, monkeypatch, count):
    monkeypatch.setattr(vector_codes, "SHARD", 150)
    rnd = np.random.default_rng(count)
    rows = [(i * 3, rnd.normal(0, 0.2, 32).astype(np.float32).tolist(), [None, 1, 2][i % 3]) for i in range(count)]
    rows += [(5000 + i, rows[0][1], 1) for i in range(count // 2)] + [(9001, None, 1), (9002, [None] * 32, 1), (9003, [float("nan")] * 32, 2), (9004, [], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string").repartition(3)
    assert sorted(tuple(r) for r in vector_codes.encode_vectors(table).collect()) == plain_codes(rows)


def test_no_usable_vector_gives_no_code(spark):
    table = spark.createDataFrame([(1, None, 1), (2, [1.0, 2.0], 1)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.encode_vectors(table).count() == 0


def test_shapley_weights_are_mean_marginals():
    for n in (2, 3, 5):
        removed = [random.Random(s).randint(0, 99) if s else 0 for s in range(1 << n)]
        for i, weights in enumerate(shapley_weights(n)):
            marginal = sum(removed[sum(1 << x for x in order[: order.index(i) + 1])] - removed[sum(1 << x for x in order[: order.index(i)])] for order in permutations(range(n)))
            assert sum(w * r for w, r in zip(weights, removed)) == marginal


def plain_audit(rows, labels):
    first, fails, parts = {}, {}, {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i}
        fails[i] = {x for x, yes in failed.items() if yes}
        parts.setdefault(lang or "", []).append(i)
    out = []
    for part, ids in parts.items():
        found, shapley = [], Counter()
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                failing = {i for i in ids if letter in fails[i]}
                removed = left & failing
                left -= removed
                shapley[letter] += len(removed)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in removed) for k in (0, 1)]
                found.append((part, "".join(order), step, len(left), len(removed), len(failing - removed), sum(fails[i] == {letter} for i in ids), *lost))
        out += [(*row, shapley[row[1][row[2] - 1]]) for row in found]
    return sorted(out)


def test_filter_audit_equals_a_plain_replay(spark):
    rnd = random.Random(3)
    texts = [None, "", " \t\n", "A B", "x | y", "é" * 50 + "ABC", " ".join(f"w{i}" for i in range(250)), " ".join(["same"] * 250), " ".join(f"W{i}" for i in range(250)), " ".join("ab" * 300)]
    rows = [(i, rnd.choice(texts), rnd.choice(["en", "de", None, ""])) for i in range(120)]
    labels = {i: (rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for i in range(0, 140, 2)}
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, part string, fails int")
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    filters = {**text_filters(F.col("text")), "E": REPEATED}
    run = lambda table: audit_filters(failure_counts(table, known, filters, "lang"), list(filters))
    assert sorted(tuple(r) for r in run(documents).collect()) == plain_audit(rows, labels)
    assert run(documents.limit(0)).count() == 0
