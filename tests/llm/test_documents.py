"""Operators over documents, each against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesboard.llm import similarity, words
from salesboard.llm.components import connected_components
from salesboard.llm.decontamination import find_benchmark_overlap
from salesboard.llm.line_dedup import remove_repeated_lines
from salesboard.llm.mixing import mix_sources
from salesboard.llm.pii import find_pii, mask_pii
from salesboard.llm.scoring import score_documents, train_word_model
from salesboard.llm.similarity import Audit, audited_depth, matching_depth, near_duplicates, shingle_sets, signatures
from salesboard.llm.toxicity import score_toxicity, train_toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed, count):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 6))) for _ in range(count))


def test_words_of_pieces_and_text_borders(monkeypatch):
    monkeypatch.setattr(words, "PIECE", 40)
    texts = ["", "ab", "AB cd", None, "x", "É é", prose(1, 300), "y" * 9000, "-"]
    found = words.words_of(pa.array(texts), prefix=4)
    expected = [split(t) for t in texts]
    assert np.diff(found.first).tolist() == [len(x) for x in expected]
    names = dict(zip(found.hashes.tolist(), (w for x in expected for w in x)))
    assert [names[h] for h in found.hashes.tolist()] == [w for x in expected for w in x]


def test_personal_data(documents):
    texts = [
        "Mail é a.b@c.de, then x@y.z@w.org; host 10.0.0.255 not 10.0.0.256",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +1 (415) 555-1234",
        "IBAN GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33",
        "social security 123-45-6789", "item 123-45-6789", "", None, "7 " * 20000, "a." * 20000,
        "IBAN GB82 WEST 1234 5698 7654 32 BIC NWBKGB2L, NO93 8601 1117 947 DUE 30 DAYS, DE89370400440532013000 EUR",
    ]
    rows = find_pii(documents(list(enumerate(texts)))).orderBy("doc_id").collect()
    found = [[(s.kind, s.match) for s in row.pii] for row in rows]
    assert found[0] == [("email", "a.b@c.de"), ("email", "x@y.z"), ("ip", "10.0.0.255")]
    assert found[1] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (415) 555-1234")]
    assert found[2] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found[3] == [("ssn", "123-45-6789")] and not any(found[4:9])
    assert found[9] == [("iban", "GB82 WEST 1234 5698 7654 32"), ("iban", "NO93 8601 1117 947"), ("iban", "DE89370400440532013000")]
    assert all(texts[i][s.start : s.end] == s.match for i, row in enumerate(rows) for s in row.pii)
    masked = [r.text for r in mask_pii(documents(list(enumerate(texts)))).orderBy("doc_id").collect()]
    assert masked[1] == "card [card], not 4111 1111 1111 1112; call [phone]" and masked[5:9] == texts[5:9]
    assert masked[9] == "IBAN [iban] BIC NWBKGB2L, [iban] DUE 30 DAYS, [iban] EUR"


def test_benchmark_overlap(spark, documents):
    items = [(1, prose(1, 30)), (2, "one two"), (3, prose(3, 10)), (4, None), (5, "..."), (3, prose(3, 10)), (None, prose(9, 12))]
    texts = [
        prose(5, 40) + " " + prose(1, 30)[40:130] + " " + prose(6, 5), "ONE-Two one", "one", prose(3, 10).upper(), "", None,
        " ".join(prose(3, 10).split()[:9]), prose(9, 12), "one two " * 300, prose(3, 10).upper(),
    ]
    windows = defaultdict(set)
    for item, text in items:
        item_words = split(text)
        size = min(10, len(item_words))
        for i in range(len(item_words) - size + 1 if size else 0):
            windows[tuple(item_words[i : i + size])].add(item)
    expected = Counter()
    for doc, text in enumerate(texts):
        own, hit, known = split(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    known |= owners
        expected[(doc, len(own), len(hit), tuple(sorted(str(x) for x in known if x is not None)))] += 1
    rows = documents([*enumerate(texts), (3, texts[3])])
    expected[next(k for k in expected if k[0] == 3)] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_overlap(rows, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found) == expected
    assert find_benchmark_overlap(documents([]), benchmark).count() == 0
    assert not find_benchmark_overlap(rows, benchmark.limit(0)).where("contaminated").count()


@pytest.mark.parametrize("strip", [2048, 3])
def test_near_duplicates(documents, monkeypatch, strip):
    monkeypatch.setattr(similarity, "STRIP", strip)  # with 3, nodes of the forest hold more rows than a block
    texts = []
    for group in range(12):
        base = prose(group, 60).split()
        for copy in range(5):
            rnd, own = random.Random(copy), list(base)
            for _ in range(copy % 3):
                own[rnd.randrange(len(own))] = f"w{copy}"
            texts.append(" ".join(own))
    texts += ["", None, "a b", "A, b", "b a", "dog bites man", "man bites dog", "...", texts[0], texts[0]]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := split(t)) else set() for t in texts]
    alike = lambda a, b: bool(a) and len(a & b) >= 0.8 * len(a | b)
    links = [[j for j in range(len(texts)) if j != i and alike(sets[i], sets[j])] for i in range(len(texts))]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(texts))]
    found = near_duplicates(documents(list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [(r.group_id, r.n_links) for r in found] == [(g, len(x)) for g, x in zip(group, links)]
    assert [r.kept for r in found] == [i == g for i, g in enumerate(group)]
    assert near_duplicates(documents([])).count() == 0
    assert 1 - (1 - 0.8 ** matching_depth(0.8, 0.999)) ** 24 >= 0.999


def test_an_audit_measures_which_links_the_forest_finds():
    base, texts = prose(5, 120).split(), []
    for changes in range(25):
        rnd, own = random.Random(changes), list(base)
        for at in rnd.sample(range(len(own)), changes // 4):
            own[at] = f"new{changes}"
        texts.append(" ".join(own))
    texts += [prose(i, 50) for i in range(20)]
    hashes, first = shingle_sets(words.words_of(pa.array(texts)), 5)
    names, paths, _ = signatures(hashes, first)
    sets = [set(hashes[a:b].tolist()) for a, b in zip(first, first[1:])]
    expected = Counter()
    for i, j in ((i, j) for i in range(10) for j in range(len(texts)) if sets[i] != sets[j]):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            ends = [[int(p).to_bytes(8, "big") for p in paths[k]] for k in (i, j)]
            expected[i, max(next((n for n in range(8) if a[n] != b[n]), 8) for a, b in zip(*ends))] += 1
    assert expected and Audit(texts[:10], 5, 0.8).links(hashes, first, names, paths) == expected
    assert not Audit([], 5, 0.8).links(hashes, first, names, paths)


def test_paths_are_shortened_until_recall_is_reached():
    assert audited_depth({}, 6, 0.999) == 6
    assert audited_depth({(0, 8): 5, (1, 6): 1}, 6, 0.999) == 6
    assert audited_depth({(0, 8): 1000, (1, 4): 1, (1, 8): 1}, 6, 0.9) == 4  # the text with many links does not hide the other
    assert audited_depth({(0, 0): 1}, 6, 0.9) == 1


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 50), (60, 100), (7, 7), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 60: 50, 100: 50}


def test_repeated_lines(documents):
    line, other = "this line stands in many documents", "another line of more than five words"
    rows = [(2, f"{line}\nshort one\n{other}"), (1, f"new words\n{line.upper()} "), (3, f"{other}\n{other}\nshort one"), (4, None), (5, ""), (5, ""), (None, line)]
    found = {(r.doc_id, r.text): r.removed for r in remove_repeated_lines(documents(rows)).collect()}
    assert set(found) == {(2, f"short one\n{other}"), (1, rows[1][1]), (3, "short one"), (4, None), (5, ""), (None, "")}
    assert [(s.start, s.end, s.first_doc_id) for s in found[(2, f"short one\n{other}")]] == [(0, len(line) + 1, 1)]
    assert remove_repeated_lines(documents([])).count() == 0


def test_repeated_passages_within_lines(documents):
    shared, phrase = prose(77, 60).replace("a", "é"), " ".join(prose(78, 8).split())
    rows = [(i, f"{prose(i, 30 + i)} {shared} {prose(i + 50, 20)} {phrase} {prose(i + 90, 20)}") for i in range(6)]
    rows += [(10, prose(500, 90)), (11, "one two " * 400), (12, "7 " * 3000 + "\n" + shared), (13, f"\n\n{shared}\n")]
    found = {r.doc_id: r for r in remove_repeated_lines(documents(rows)).collect()}
    texts = dict(rows)
    for i in (0, 10, 11):
        assert found[i].text == texts[i] and found[i].removed is None
    for i in range(1, 6):
        gone = "".join(texts[i][s.start : s.end] for s in found[i].removed)
        assert gone in shared + " " and len(gone.split()) >= 40
        assert min(s.first_doc_id for s in found[i].removed) == 0 and max(s.first_doc_id for s in found[i].removed) < i
        assert found[i].text == texts[i].replace(gone, "") and phrase in found[i].text
    assert found[13].text.startswith("\n\n") and len(found[13].text.split()) <= 20


def test_repeated_passages_of_short_lines(documents):
    def verse(seed, lengths):
        own = iter(prose(seed, sum(lengths)).split())
        return "".join(" ".join(next(own) for _ in range(n)) + "\n" for n in lengths)

    shared, mixed = verse(300, [3, 4, 2, 1] * 8), verse(301, [7, 3, 6, 4] * 5)
    line = "\u4eca\u65e5\u306f\u5929\u6c17\u304c\u3068\u3066\u3082\u826f\u3044\n"  # "the weather is very fine today"
    rows = [(i, verse(310 + i, [2, 3, 4]) + shared + verse(320 + i, [3, 1, 4])) for i in range(3)]
    rows += [(i, verse(310 + i, [9]) + mixed + verse(320 + i, [8])) for i in (3, 4)]
    rows += [(i, verse(310 + i, [9]) + line + "Yes\n" + verse(320 + i, [8])) for i in (5, 6)]
    found, texts = {r.doc_id: r.text for r in remove_repeated_lines(documents(rows)).collect()}, dict(rows)
    assert all(found[i] == texts[i] for i in (0, 3, 5))
    for i in (1, 2):
        left = set(found[i].splitlines())
        assert set((verse(310 + i, [2, 3, 4]) + verse(320 + i, [3, 1, 4])).splitlines()) <= left <= set(texts[i].splitlines())
        assert len(found[i].split()) <= 17 + 25
    assert found[4] == texts[4].replace("".join(mixed.splitlines(True)[:-1]), "")  # the last words may stay
    assert found[6] == texts[6].replace(line, "")


def test_toxicity_on_held_out_rows(spark, documents):
    rnd = random.Random(0)
    bad = ["grumblor", "snarkfit", "vexling"]  # stand for insults
    toxic = [i % 4 == 0 for i in range(600)]
    rows = [(i, prose(i, 40) + (" " + " ".join(rnd.choices(bad, k=3)) if yes else "")) for i, yes in enumerate(toxic)]
    labels = spark.createDataFrame([(i, int(yes)) for i, yes in enumerate(toxic) if i < 400] + [(9999, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    model = train_toxicity(documents(rows), labels)
    scored = score_toxicity(documents([*rows[400:], (9000, None), (9001, "")]), model).collect()
    assert all((r.toxicity >= 0.3) == (r.doc_id < 9000 and toxic[r.doc_id]) for r in scored) and len(scored) == 202
    assert score_toxicity(documents([]), train_toxicity(documents([]), labels)).count() == 0


def test_few_labels_end_and_find_what_the_toxic_texts_share(spark, documents):
    rows = [(i, prose(i, 20) + (" grumblor" if i < 4 else "")) for i in range(12)]  # the last word stands for an insult
    labels = spark.createDataFrame([(i, int(i < 4)) for i in range(9)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in score_toxicity(documents([*rows, (20, "grumblor")]), train_toxicity(documents(rows), labels)).collect()}
    assert min(scores[i] for i in (0, 1, 2, 3, 20)) > max(scores[i] for i in range(4, 12))


def test_word_order_raises_the_score(documents):
    rnd = random.Random(0)
    phrases = ["the cat sat", "a dog ran", "my bird flew"]
    text = lambda count: " ".join(rnd.choices(phrases, k=count))
    model = train_word_model(documents([(i, text(1500)) for i in range(150)]).coalesce(1))
    fresh = text(60)
    mixed = " ".join(rnd.sample(fresh.split(), 180))
    found = {r.doc_id: r for r in score_documents(documents([(1, fresh), (2, mixed), (3, None), (4, "")]), model).collect()}
    assert found[1].mean_log_likelihood > found[2].mean_log_likelihood + 0.5
    assert found[1].log_likelihood == pytest.approx(180 * found[1].mean_log_likelihood)
    assert (found[3].n_words, found[3].log_likelihood, found[4].mean_log_likelihood) == (0, 0.0, None)


def test_every_word_has_its_own_place_in_the_score(documents, monkeypatch):
    """The probabilities of all words at one place add up to 1, and neighbours decide between equally frequent words."""
    from salesboard.llm import scoring

    monkeypatch.setattr(scoring, "AT_HAND", 20)
    rnd = random.Random(1)
    pairs = [("red", "apple"), ("blue", "ocean"), ("tall", "tower"), ("cold", "winter")]
    fillers = [f"f{i}" for i in range(300)]
    text = lambda: " ".join(" ".join((*rnd.choice(pairs), rnd.choice(fillers))) for _ in range(400))
    rows = [(i, text()) for i in range(150)] + [(900, "once"), (901, "twice twice")]
    model = train_word_model(documents(rows).coalesce(1))
    vocabulary = sorted({w for _, t in rows for w in t.split()})
    asked = [(i, f"f1 red {w} f2 blue") for i, w in enumerate(vocabulary)]
    asked += [(1000, "f1 red apple f2 blue ocean f3"), (1001, "f1 red ocean f2 blue apple f3"), (1002, "once"), (1003, "twice"), (1004, "never")]
    found = {r.doc_id: r for r in score_documents(documents(asked), model).collect()}
    assert found[1000].log_likelihood > found[1001].log_likelihood + 2
    assert found[1003].log_likelihood != found[1002].log_likelihood
    # The probability of the word in the middle alone, in plain numbers.
    hashes = words_of_each(vocabulary)
    classes, cells = model.classes[scoring._buckets(hashes)], scoring._cells(hashes)
    near = np.repeat([[model.classes[scoring._buckets(words_of_each([w]))[0]]] for w in ("f1", "red", "f2", "blue")], len(vocabulary), axis=1)
    _, chances, _, inner = scoring._forward(model.weights, scoring._shares(model.totals), near, classes)
    counts = Counter(w for _, t in rows for w in t.split())
    share = np.array([counts[w] for w in vocabulary]) / model.totals[classes, cells]
    at = np.arange(len(vocabulary))
    assert float((chances[at, classes] * inner[at, cells] * share).sum()) == pytest.approx(1, abs=0.02)


def words_of_each(texts):
    return words.words_of(pa.array(texts)).hashes


def test_source_mix(spark):
    sizes = {("web", "en", "a"): 300, ("web", "en", "b"): 20, ("web", "de", "c"): 100, ("books", "en", "d"): 180, (None, "en", "e"): 0}
    rows = [(i * 1000 + k, "one two three four five", *leaf, "x") for i, (leaf, n) in enumerate(sizes.items()) for k in range(n)]
    table = spark.createDataFrame([*rows, (None, None, *list(sizes)[0], "x"), (-1, "", *list(sizes)[0], "x")], "doc_id long, text string, domain string, lang string, source string, passes string")
    mix = mix_sources(table, ("domain", "lang", "source"), {"domain": {"web": 3.0, "books": 1.0}}, max_epochs=2, seed=7).where("text != ''")
    taken = {(r.domain, r.lang, r.source): r["count"] for r in mix.groupBy("domain", "lang", "source").count().collect()}
    # 600 rows: 450 to the web, half of that to each language; German holds 200 in two passes, b 40.
    assert taken == {("web", "en", "a"): 210, ("web", "en", "b"): 40, ("web", "de", "c"): 200, ("books", "en", "d"): 150}
    assert mix.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert mix.where("epoch = 1").count() == 120
    assert mix_sources(table.limit(0), ("domain",), {}).count() == 0


def test_no_budget_is_lost_below_a_branch_of_weight_0(spark):
    leaves = [("web", "a", 500), ("web", "b", 300), ("books", "c", 250)]
    rows = [(i * 1000 + k, "word", domain, source) for i, (domain, source, n) in enumerate(leaves) for k in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string")
    mix = mix_sources(table, ("domain", "source"), {"source": {"a": 0}}, max_epochs=4)
    assert mix.count() == 1050 and mix.where("source = 'a'").count() == 0
