"""Operators over web pages and embeddings. All pages and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from salesboard.llm.embeddings import near_vectors
from salesboard.llm.html_text import extract_text, main_text, minimum_cut
from salesboard.llm.warc import read_records, write_archives


def test_archives_give_back_every_payload(spark, tmp_path):
    rnd = random.Random(3)
    pieces = ["\r\n", "\r", "\n", "WARC/1.1\r\n", "WARC", "é", "x", "\r\n\r\nWARC/1.1\r\n"]
    pages = [(i, "".join(rnd.choices(pieces, k=rnd.randrange(60)))) for i in range(200)]
    pages += [(i + 1000, html) for i, html in pages[::3]] + [(5000, None), (5001, ""), (None, "n" * 200)]
    write_archives(spark.createDataFrame([(i, "u\r\nv", h, 1) for i, h in pages], "page_id long, url string, html string, digest int"), f"{tmp_path}/w", chunk=50)
    first = {}
    for i, html in pages:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(first.get(html, i), i)
    expected = Counter()
    for i, html in pages:
        body, origin = (html or "").encode(), first.get(html, i)
        expected[(i, len(body), hashlib.sha256(body).hexdigest(), "response" if origin == i else "revisit", None if origin == i else origin)] += 1
    found = read_records(spark, f"{tmp_path}/w").collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.type, r.refers_to) for r in found) == expected


def test_main_text(spark):
    long = "These are the words of a paragraph that says a good deal about its subject, at length. "
    page = (
        "<html><head><title>T</title><style>p{x:y}</style></head><body><nav><a href='/'>Home</a></nav><header>Site</header>"
        f"<article><header><h1>Head &amp; line</h1></header><p>{long}<b>More</b>\n text<p>Short.</p><div class='ad'>Buy</div><script>var a='</p>'</script>"
        "<div class=comments><p>First!</p></div></article><aside>Side</aside><!-- <p>x --><footer>&copy; me</footer></body></html>"
    )
    assert main_text(page) == f"Head & line\n\n{long}More text\n\nShort."
    plain = f"<div><a href=1>Home</a> <a href=2>News</a></div><div><p>{long * 2}</p><p>Yes.</p><p>{long * 2}</p></div>"
    assert main_text(plain) == f"{(long * 2).strip()}\n\nYes.\n\n{(long * 2).strip()}"
    rows = spark.createDataFrame([(1, page, "t"), (2, None, "t"), (3, "", "t"), (4, "<p", "t"), (5, "</div>" * 5000, "t")], "page_id long, html string, text string")
    assert [r.text for r in extract_text(rows).orderBy("page_id").collect()] == [main_text(page), "", "", "", ""]


def test_names_of_wrappers_do_not_hide_the_text():
    long = "These are the words of a paragraph that says a good deal about its subject, at length."
    story = f"<h1>Head</h1><p>{long}</p>"
    assert main_text(f"<body class='has-sidebar'>{story}</body>") == f"Head\n\n{long}"
    assert main_text(f"<div class='with-sidebar'><article>{story}</article><div class='sidebar'>{long}</div></div>") == f"Head\n\n{long}"
    assert main_text(f"<form id=form1><main>{story}</main></form>") == f"Head\n\n{long}"
    assert main_text(f"<article><div class='post-header'><h1>Head</h1><p>Lead</p></div><p>{long}</p><div class='related'>{long}</div></article>") == f"Head\n\nLead\n\n{long}"
    assert main_text(f"<div class='page-sidebar-left'>{story * 6}</div><div class='ad'>{long}</div>") == "\n\n".join(["Head", long] * 6)
    assert main_text(f"<div class='related'><article>{story}</article></div><aside><article>{story}</article></aside>") == ""


def test_quotes_in_tags_open_values_only_after_an_equals_sign():
    long = "These are the words of a paragraph that says a good deal about its subject, at length."
    for tag in ("<p title=it's>", '<p class="a"">', "<p 'x>", '<p title="a > b" id = \'c>d\'>', '<p title="">', "<p a=b=c>", "<p title= =>"):
        assert main_text(f"<article>{tag}{long}</p><p>{long}</p><p>{long}</p></article>") == "\n\n".join([long] * 3), tag


def test_skipped_elements_end_where_they_should():
    long = "These are the words of a paragraph that says a good deal about its subject, at length."
    for odd in (
        "<svg viewBox='0 0 1 1'/>", "<svg/>", "<svg><path d='M0'/><g><text>x</text></g></svg>", "<svg><path d='M0'>", "<button-group></button-group>", "<title-bar></title-bar>",
        "<div><button>Buy</div>", "<div><select><option>One<option>Two</div>", "<button><div>Buy</div></button>", "<span><button>Buy</span>", "<noscript><p>Old</noscript>",
    ):
        assert main_text(f"<article>{odd}<p>{long}</p><button>Go</button><p>{long}</p><svg></svg></article>") == f"{long}\n\n{long}", odd
    assert main_text(f"<p>{long} <button>Go</button>{long}</p>") == f"{long} {long}"


def test_minimum_cut_is_the_cheapest_labelling():
    rnd = random.Random(1)
    for _ in range(60):
        size = rnd.randint(1, 7)
        gains = [rnd.uniform(-2, 2) for _ in range(size)]
        edges = [(a, b, rnd.uniform(0, 2)) for a in range(size) for b in range(a) if rnd.random() < 0.5]
        cost = lambda kept: sum(abs(g) for g, k in zip(gains, kept) if (g > 0) != k) + sum(c for a, b, c in edges if kept[a] != kept[b])
        best = min(cost([bool(n >> i & 1) for i in range(size)]) for n in range(1 << size))
        assert abs(cost(minimum_cut(gains, edges)) - best) < 1e-6


def test_near_vectors_match_brute_force(spark):
    rnd = np.random.default_rng(0)
    centres = rnd.normal(size=(30, 16))
    vectors = [(centres[i % 30] + rnd.normal(size=16) * rnd.choice([0.02, 0.15, 1.0])).tolist() for i in range(500)]
    vectors += [vectors[0]] * 40 + [(np.array(vectors[1]) + rnd.normal(size=16) * 0.001).tolist() for _ in range(150)]
    rows = [(i, v, i % 3 if i < 500 else 0) for i, v in enumerate(vectors)]
    rows += [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (1003, [None] * 16, 0), (1004, [], 0), (1005, vectors[0], None), (1006, [1.0], 0)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[: len(unit)]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.arange(len(unit))
    for _ in range(20):
        group = np.minimum(group, np.where(linked, group, len(unit)).min(axis=1))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = near_vectors(table).orderBy("vec_id").collect()
    assert [(r.vec_id, r.n_links, r.component_id) for r in found] == [
        *((i, int(n), int(g)) for i, (n, g) in enumerate(zip(linked.sum(axis=1), group))), *((i, 0, i) for i in range(1000, 1007))
    ]
    assert near_vectors(table.limit(0)).count() == 0
