"""Corpus operations on small rows built here (all texts are made up for the tests), against
brute force, round trips or stated rules."""

import gzip
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tillcast.llm import (
    language_model, mixture, near_duplicates, page_text, phrase_index, sharding, surrogates, top_k,
    toxicity, web_archive,
)
from tillcast.llm.components import connected_components

DOCS = "doc_id long, text string, source string, size string, shard string"
BASE = " ".join(f"w{k}" for k in range(60))
LONG = " ".join(f"x{k % 977}" for k in range(60_000))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows, NULLs, an empty and a very long text, and columns whose
    names the operations use themselves."""
    rows = [(1, BASE, "a"), (2, BASE, "a"), (3, BASE + " end", "b"), (4, "one two", None),
            (4, "one two", None), (5, None, "b"), (6, "", "b"), (7, LONG, "c"), (None, "no id", "c"),
            (8, "other words " * 5, "é")]
    return spark.createDataFrame([(*r, "kept", "kept") for r in rows], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_copies_form_one_group(docs, empty):
    got = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (None, None)}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_chained_links_reach_the_smallest_node(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(30)] + [(50, 40), (50, 50)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {k: 0 for k in range(31)} | {40: 40, 50: 40}


def test_phrases_match_brute_force(spark, docs, empty):
    items = spark.createDataFrame([(1, BASE[20:90]), (2, "One, TWO"), (3, None), (4, "!")],
                                  "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"])
           for r in phrase_index.contamination(docs, items, width=5).collect()}
    inner = len(re.findall(r"w\d+", BASE[20:90]))
    assert got[1][0] == 60 and inner - 2 <= got[1][1] <= inner and got[1][2] == ["1"]
    assert got[4] == (2, 2, ["2"]) and got[5] == got[6] == (0, 0, []) and got[7][0] == 60_000
    assert phrase_index.contamination(empty, items).count() == 0


def test_terms_near_each_other(docs):
    index = phrase_index.build_index(docs)
    near = lambda *terms, within: {r.doc_id for r in phrase_index.near_matches(index, terms, within).collect()}
    assert near("w3", "w7", within=4) == {1, 2, 3}
    assert near("w3", "w8", within=4) == set()


def test_sources_reach_their_targets(docs, empty):
    targets = {r.source: r for r in mixture.source_targets(docs).collect()}
    assert sum(r.target for r in targets.values()) == pytest.approx(
        1.5 * sum(r.source_size for r in targets.values()))
    assert all(r.target <= 2 * r.source_size for r in targets.values())
    mixed = mixture.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixture.mix_documents(docs).collect()))
    assert mixture.mix_documents(empty).count() == 0


def test_shards_are_near_equal_and_gapless(spark, docs, empty):
    many = spark.createDataFrame([(k, "t" * (k % 90)) for k in range(4000)], "doc_id long, text string")
    rows = sharding.shard_documents(many, shards=4).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += len(r.text) + 1
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 4000 and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    place = ("shard_", "slot_")
    assert sharding.shard_documents(docs, names=place).count() == docs.count()
    assert sharding.shard_documents(empty, names=place).count() == 0


def test_toxic_words_are_learnt(spark):
    plain = ["good day to you all", "the weather is fine", "we read a book today", ""]
    texts = [(k, plain[k % 4] + (" you awfulword" if k % 5 == 0 else "")) for k in range(200)]
    docs = spark.createDataFrame(texts + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(100)] + [(101, None)],
                                   "doc_id long, label int")
    model = toxicity.train(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((got[k] >= 0.3) == (k % 5 == 0) for k in range(100, 200)) and got[900] < 0.3
    assert toxicity.without_toxic(docs, model, 0.3).count() == 161
    none = toxicity.train(docs, labels.where("label = 0"))
    assert max(r.score for r in toxicity.score(docs, none).collect()) < 1e-9


def test_best_vectors_match_brute_force(spark):
    r = np.random.default_rng(5)
    v = r.integers(-3, 4, (300, 6)) / 64
    rows = [(k, x.tolist()) for k, x in enumerate(v)] + [(999, None), (998, [None] * 6), (997, [float("nan")] * 6)]
    vectors = top_k.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {}
    for row in top_k.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=7, vector_block=64).collect():
        got.setdefault(row.query_id, []).append((row.rank, row.vec_id, row.score))
    whole = np.floor(64 * v).astype(int)
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ whole[k]), k) for k in range(300) if k != q)[:7]
        assert sorted(got[q]) == [(i + 1, k, -s) for i, (s, k) in enumerate(best)]


def test_backoff_scores_follow_the_counts(spark, empty):
    docs = spark.createDataFrame([(1, "a b"), (2, "A  b c"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.log_score) for r in language_model.backoff_scores(docs, parts=2).collect()}
    assert got[1] == (2, pytest.approx(0)) and got[3] == (0, 0)
    assert got[2] == (3, pytest.approx(np.log(0.4 / 5)))
    assert language_model.backoff_scores(empty).count() == 0


def test_surrogates_are_consistent_and_distinct(spark, empty):
    text = "Write to ab.12@mail.example.com or +1 (555) 555-0101, card 4111111111111111."
    docs = spark.createDataFrame([(1, text), (2, text + " Mrs. Smith"), (3, "nothing"), (4, None)],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, b"test key").collect()}
    assert got[2].text.startswith(got[1].text) and got[1].n_replaced == 3 and got[2].n_replaced == 4
    assert not any(x in got[2].text for x in ("ab.12", "555-0101", "4111111111111111", "Smith"))
    assert re.search(r"card (\d{16})\.", got[1].text) and got[3].text == "nothing" and got[4].text is None
    few = spark.createDataFrame([(f"{k}.1.1.1",) for k in range(200)], "entity string")
    drawn = surrogates.distinct_surrogates(few, b"k").collect()
    assert len({r.surrogate for r in drawn}) == 200 and not {r.surrogate for r in drawn} & {r.entity for r in drawn}
    assert surrogates.replace_personal_data(empty, b"k").count() == 0


def test_spellings_and_later_mentions_share_a_surrogate(spark):
    # Names, addresses and numbers made up for the test.
    text = ("Mr. John Smith|Mr. Smith|Smith|John|+1 (555) 555-0101|+1 555 555 0101|A.b@Mail.com|a.b@mail.com"
            "|(555) 555-0102|555-555-0102|030 1234567|2024-01-15|Smithson")
    docs = spark.createDataFrame([(1, text), (2, "Smith")], "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, b"test key").collect()}
    full, titled, family, given, p1, p2, m1, m2, l1, l2, l3, *rest = got[1].text.split("|")
    assert full == f"Mr. {given} {family}" and titled == f"Mr. {family}" and family != "Smith" and given != "John"
    digits = lambda s: re.sub(r"\D", "", s)
    assert digits(p1) == digits(p2) != "15555550101" and m1 == m2 != "a.b@mail.com"
    assert digits(l1) == digits(l2) != "5555550102" and l3 != "030 1234567"
    assert rest == ["2024-01-15", "Smithson"] and got[1].n_replaced == 11 and got[2].text == "Smith"


def test_every_address_gets_another_one():
    # Addresses made up for the test: letters of many scripts, and one without any letter or digit to draw.
    for entity in ("李雷@例子.com", "محمد@مثال.com", "é@ß.com", "_@-.com"):
        drawn = [surrogates.surrogate(entity, b"k", attempt) for attempt in range(4)]
        assert len(set(drawn)) == 4 and entity not in drawn[1:]


def test_wrappers_separate_template_from_content():
    page = lambda body: f"<body><div><p>Our site</p></div><div><p>{body}</p></div></body>"
    wrapper = page_text.induce([page("first"), page("second"), page("third")])
    assert page_text.main_text(page("new &amp; good"), wrapper) == "new & good"
    article = "<nav>menu</nav><article><h1>T</h1><p>a\n b<p>c<div class='ad'>buy</div></article><footer>f"
    assert page_text.main_text(article) == "T\na b\nc"
    assert page_text.main_text(None) == page_text.main_text("") == ""


def test_classes_do_not_hide_the_story():
    story = "<div class='entry-header'><h1>T</h1></div><p>a</p><div class='share-links'>s</div>"
    for page in (f"<body class='has-sidebar'><article>{story}</article></body>",
                 f"<article class='post comments-open'>{story}</article>",
                 f"<div class='with-sidebar'><main id='nav-target'>{story}</main></div>"):
        assert page_text.main_text(page) == "T\na"
    assert page_text.main_text("<div class='site-header'>x</div><p>a</p>") == "a"


def test_pages_without_html_or_url(spark):
    pages = spark.createDataFrame([(1, None, "<p>x</p>"), (2, "http://h/1", None)],
                                  "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract(pages).collect()} == {1: "x", 2: ""}


def test_template_is_left_out_of_articles_too(spark):
    story = lambda k: f"story {k} " + " ".join(f"s{k}x{i}" for i in range(30))
    html = [f"<article><p>Read us daily</p><p>{story(k)}</p>{'<p>more</p>' * (k == 3)}</article>" for k in range(8)]
    html += [f"<article>teaser {k}</article><div><p>{story(k)}</p></div>" for k in (8, 9)]
    pages = spark.createDataFrame([(k, "http://h/", h) for k, h in enumerate(html)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract(pages).collect()}
    assert got == {k: ("" if k < 8 else f"teaser {k}\n") + story(k) + "\nmore" * (k == 3) for k in range(10)}


def test_a_heading_that_some_articles_share_stays(spark):
    story = lambda k: f"story {k} " + " ".join(f"s{k}x{i}" for i in range(30))
    html = [f"<nav>Home</nav><article><p>{story(k)}</p>{'<h2>Background</h2>' * (k % 2)}<p>end {k}</p></article>"
            for k in range(12)]
    pages = spark.createDataFrame([(k, "http://h/", h) for k, h in enumerate(html)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract(pages).collect()}
    assert got == {k: story(k) + "\nBackground" * (k % 2) + f"\nend {k}" for k in range(12)}


def test_copies_of_a_story_are_not_its_template(spark):
    story = lambda k: " ".join(f"s{k}x{i}" for i in range(30)) + f"</p><p>end of {k}"
    html = [f"<p>Our site</p><p>{story(max(k, 8))}</p><p>day {k}</p>" for k in range(12)]
    rows = [(k, "http://h/", h) for k, h in enumerate(html)]
    rows += [(k + 20, "http://copies/", h) for k, h in enumerate(html[:8])]
    got = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()}
    assert all(got[k] == story(max(k, 8)).replace("</p><p>", "\n") + f"\nday {k}" for k in range(12))
    assert all(story(8).replace("</p><p>", "\n") in got[k + 20] for k in range(8))


def test_derived_records_refer_to_their_source(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Hello</p>"
    rows = spark.createDataFrame([("<urn:uuid:1>", "http://h/", None, block), ("<urn:uuid:2>", None, None, None)],
                                 "record_id string, target_uri string, date string, block binary")
    got = {(r.refers_to, r.warc_type): r for r in web_archive.derive(rows).collect()}
    text, about = got["<urn:uuid:1>", "conversion"], got["<urn:uuid:1>", "metadata"]
    assert text.block == "Hello" and text.concurrent_to == about.record_id and len(got) == 4
    assert text.source_digest == web_archive.digest(b"<p>Hello</p>")
    assert text.source_headers == {"content-type": "text/html"}


def test_encoded_payloads_are_read_as_text():
    page = b"<p>Hello</p>"
    chunked = lambda data: b"5\r\n" + data[:5] + b"\r\n%x\r\n" % (len(data) - 5) + data[5:] + b"\r\n0\r\n\r\n"
    raw = zlib.compressobj(wbits=-15)
    for head, payload in {b"Content-Encoding: gzip": gzip.compress(page), b"Content-Encoding: deflate": zlib.compress(page),
                          b"Content-Encoding:  deflate": raw.compress(page) + raw.flush(),
                          b"Transfer-Encoding: chunked": chunked(page), b"Content-Encoding:  gzip": page,
                          b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip": chunked(gzip.compress(page))}.items():
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + head + b"\r\n\r\n" + payload
        text, _ = web_archive.derived_records("<urn:uuid:1>", None, None, block)
        assert text["block"] == "Hello" and text["source_digest"] == web_archive.digest(payload)
    for head in ({"content-type": "image/png"}, {"content-type": "text/html", "content-encoding": "br"}):
        assert web_archive.plain_text(head, b"\x89PNG\r\n") == ""
