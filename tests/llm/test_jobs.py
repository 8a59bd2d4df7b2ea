"""The corpus jobs and the pipeline over small tables built here (all texts are made up for the
tests), against brute force with the settings that the jobs use."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tillcast.llm import jobs

ITEM = " ".join(f"frage{k}" for k in range(14))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables with copies altered in various places, item passages, NULLs and a hot source."""
    draw, texts = random.Random(11), []
    for base in range(5):
        words = [f"b{base}w{k}" for k in range(90)]
        for edits in (0, 0, 1, 1, 1, 2, 2, 2, 2, 3, 3, 3, 4):
            copy = list(words)
            for at in draw.sample(range(90), edits):
                copy[at] = f"e{draw.randrange(40)}"
            texts.append(" ".join(copy))
    texts += [None, "", "  ", "two words", "two  words", "Two WORDS", f"before {ITEM[:60]} after", f"x {ITEM} y",
              ITEM.upper() + "!", "Kurz, aber wahr", " ".join(f"z{k % 997}" for k in range(30_000))]
    folder = tmp_path_factory.mktemp("tables")
    rows = [(k, t, "de", None if k % 7 == 0 else "hot" if k % 3 else f"s{k % 5}", "taken") for k, t in enumerate(texts)]
    put = lambda name, data, columns: spark.createDataFrame(data, columns).write.parquet(f"{folder}/{name}.parquet")
    put("documents", rows, "doc_id long, text string, lang string, source string, shard string")
    put("benchmark", [(1, ITEM), (2, "kurz aber wahr"), (3, None), (None, "two words"), (4, "...")],
        "item_id long, text string")
    put("labels", [(k, 1, int(k % 2)) for k in range(0)], "doc_id long, quality int, toxic int")
    return str(folder), rows


def test_near_duplicate_groups_match_brute_force(spark, tables):
    folder, rows = tables
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {d: d for d in sets}
    for _ in sets:  # smallest ids spread over links
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[a] == group[b] for a in sets for b in sets
               if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.near_duplicate_groups(spark, folder).collect()}
    assert got == {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}
    assert len(set(group.values())) < len(group) - 20


def test_contamination_matches_brute_force(spark, tables):
    folder, rows = tables
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = {"1": find(ITEM), "2": find("kurz aber wahr"), None: find("two words")}
    got = {r.doc_id: r for r in jobs.benchmark_contamination(spark, folder).collect()}
    for doc_id, text, *_ in rows:
        words, hit, found = find(text), set(), set()
        for item, of in items.items():
            n = min(10, len(of))
            windows = {tuple(of[k:k + n]) for k in range(len(of) - n + 1)}
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(item)
        r, listed = got[doc_id], sorted(found - {None})
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(listed), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()


def test_shards_and_mixture_keep_their_laws(spark, tables):
    folder, rows = tables
    shards = jobs.document_shards(spark, folder).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in shards} == {
        (d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t, *_ in rows}
    for shard, n in Counter(r.shard for r in shards).items():
        assert sorted(r.slot for r in shards if r.shard == shard) == list(range(n))
    mixed = jobs.source_mixture(spark, folder).collect()
    assert {(r.doc_id, r.size) for r in mixed} == {(d, len((t or "").split())) for d, t, *_ in rows}
    assert all(r.taken <= 2 * r.size and r.target <= 2 * r.source_size for r in mixed)


def test_pipeline_keeps_one_clean_copy(spark, tables):
    folder, rows = tables
    got = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in got}
    # Copies of document 0 are gone, as are the documents with items; the column named shard stays.
    assert not kept & {1, 2, 68, 72, 73, 74} and all(r.shard == "taken" for r in got)
    assert 0 < len(kept & set(range(13))) < 12
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "shard" and "shard_" in got[0].asDict()


def test_surrogates_follow_the_key(spark, tmp_path):
    # Made-up personal data.
    spark.createDataFrame([(1, "mail jane.doe@mail.example now")], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    text = lambda: jobs.documents_with_surrogates(spark, str(tmp_path)).first().text
    assert text() != text()
    spark.conf.set("spark.tillcast.surrogateKey", "a made-up key")
    try:
        assert text() == text() != "mail jane.doe@mail.example now"
    finally:
        spark.conf.unset("spark.tillcast.surrogateKey")
