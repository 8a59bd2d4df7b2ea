"""Quality verdicts, hard negatives and ranked search against brute force, on rows built here (all
texts and vectors are made up for the tests)."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import hard_negatives, jobs, lexical_search, quality_rules

DOCS = "doc_id long, text string, lang string, n_words string, score string"
WORDS = [f"wort{k}" for k in range(40)] + ["Ärger", "naïve", "ＷＩＤＥ", "it's", "😀"]


def _texts(seed: int, n: int) -> list[str | None]:
    draw = random.Random(seed)
    out = [None, "", " \n\t ", "one", "a\nb\na\n\n\n \n \nb", " ".join(f"x{k % 701}" for k in range(50_000))]
    for _ in range(n):
        words = draw.choices(WORDS, k=draw.randrange(1, 120))
        if draw.random() < 0.3:
            words = words[:15] * draw.randrange(2, 4) + words
        out.append("".join(w + draw.choice([" ", "  ", "\n", "\t", "\x0b", " # | "]) for w in words))
    return out + out[-3:]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k % 5 == 0 else "de", "kept", "kept") for k, t in enumerate(_texts(1, 60))]
    return spark.createDataFrame(rows + [rows[-1], (None, "a row without an id", "de", "", "")], DOCS)


def test_text_measures_match_brute_force(docs):
    got = {r.doc_id: r for r in quality_rules.text_measures(docs.select("doc_id", "text")).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))


@pytest.mark.parametrize("n, rate, chance", [(50, 0.05, 0.01), (400, 0.03, 0.002), (5000, 0.01, 0.05)])
def test_bound_is_the_exact_binomial_one(spark, n, rate, chance):
    got = spark.range(1).select(quality_rules.most_above(
        F.lit(n).cast("bigint"), F.lit(rate), F.lit(chance)).alias("k")).first().k
    total, want = 0.0, None
    for k in range(n):
        total += math.comb(n, k) * rate ** k * (1 - rate) ** (n - k)
        if total > chance:
            break
        want = k
    assert got == want


def test_verdicts_spare_good_documents(spark):
    draw = random.Random(3)
    rows = []
    for k in range(4000):
        words = draw.choices(WORDS[:40], k=40)
        if k % 10 == 0:
            words = [w + "###" for w in words]
        rows.append((k, " ".join(words), "de" if k % 3 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") % 10 != 0).alias("good"))
    got = quality_rules.judge(docs, labels, most_lost=0.05).collect()
    assert all(not r.kept for r in got if r.doc_id % 10 == 0)
    assert sum(not r.kept for r in got if r.doc_id % 10) <= 0.05 * 3600
    without = quality_rules.judge(docs, labels.limit(0)).where("not kept").count()
    assert without == 0 and quality_rules.judge(docs.limit(0), labels).count() == 0


VECTORS = "vec_id long, embedding array<float>, label int, part string"


def test_hard_negatives_match_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    rows = [(k, (centres[k % 6] + draw.normal(size=8) / 3).tolist(), k % 3, "") for k in range(900)]
    rows += [(1000 + k, [0.5] * 8, k % 2, "") for k in range(300)]  # one very common vector
    odd = [(2000, None, 1, ""), (2100, [None] * 8, 1, ""), (2200, [float("nan")] * 8, 1, ""),
           (2300, [0.25] * 8, None, ""), rows[0]]
    vectors = spark.createDataFrame(rows + odd, VECTORS)
    got = sorted(map(tuple, jobs.mined_negatives(vectors).collect()))
    ids, label = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(int)
    want = []
    for a in np.flatnonzero(ids % 100 == 0):
        score = x @ x[a]
        order = [k for k in np.lexsort((ids, -score)) if k != a]
        for p in [k for k in order if label[k] == label[a]][:5]:
            found = [k for k in order if label[k] != label[a] and 80 * score[p] <= 100 * score[k] <= 100 * score[p]]
            want += [tuple(map(int, (ids[a], ids[p], r + 1, ids[k], score[p], score[k])))
                     for r, k in enumerate(found[:5])]
    assert got == sorted(want)
    assert jobs.mined_negatives(vectors.limit(0)).count() == 0


def test_children_are_left_out_only_if_they_hold_nothing(spark, monkeypatch):
    """Small leaves, so that the lower nodes of the tree are used as well."""
    draw = np.random.default_rng(7)
    x = np.floor(np.vstack([c + draw.normal(size=(80, 4)) * 3 for c in draw.normal(size=(12, 4)) * 90]))
    ids, label = np.arange(len(x)), np.arange(len(x)) % 4
    space = hard_negatives.Space(4, float((x * x).sum(1).max()))
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 16)
    rows = np.arange(0, len(x), 9)
    low, high = np.full(len(rows), 1000), np.full(len(rows), 9000)
    q = hard_negatives.Queries(x[rows], ids[rows], label[rows], np.zeros(len(rows), bool), low, high)
    query, found, score = hard_negatives.search_part(q, x, ids, label, 3, space)
    got = sorted(zip(query.tolist(), found.tolist(), score.tolist()))
    want = []
    for k, row in enumerate(rows):
        s = (x @ x[row]).astype(int)
        fit = [j for j in np.lexsort((ids, -s)) if label[j] != label[row] and 1000 <= s[j] <= 9000]
        want += [(k, int(j), int(s[j])) for j in fit[:3]]
    assert got == sorted(want)


def test_ranked_search_matches_brute_force(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "SLICE_DOCS", 7)
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", 3)
    monkeypatch.setattr(lexical_search, "NODE_DOCS", 3)
    items = [(1, "Wort1 wort2, wort3"), (2, "ärger ÄRGER naïve"), (3, None), (4, "!"), (None, "it's x5 x6"),
             (5, "wort7"), (5, "wort8 wort7"), (6, "nowhere")]
    got = lexical_search.ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k=4)
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    counts = [(r.doc_id, Counter(terms(r.text))) for r in docs.collect()]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item].update(terms(text))
    want = []
    for item, of in wanted.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in counts) + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in of if c[t]), doc))
        best = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:4]
        want += [(item, k + 1, doc, -s) for k, (s, doc) in enumerate(best)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert lexical_search.ranked_documents(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
