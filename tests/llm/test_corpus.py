"""Operators on whole corpora: joins, search and mixing, against brute force over small made-up tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from faregate.llm import mixing, near_duplicates, neighbours, revisits


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def components(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return group


@pytest.mark.parametrize("common_uses", [200, 3])
def test_near_duplicates_match_brute_force(spark, monkeypatch, common_uses):
    """Groups of copies with edits, short texts, nulls, and a passage that many texts share."""
    monkeypatch.setattr(near_duplicates, "COMMON_USES", common_uses)
    rng = np.random.default_rng(3)
    passage = [f"p{i}" for i in range(20)]
    texts = [None, "", "one two", "ONE two", "one two three"]
    for _ in range(12):
        words = [f"w{x}" for x in rng.integers(0, 10_000, 60)]
        for copy in range(8):
            edited = list(words)
            for at in rng.integers(0, 60, rng.integers(0, 4)):
                edited[at] = f"e{rng.integers(0, 10_000)}"
            texts.append(" ".join(edited + passage * (copy % 2)))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(documents).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == components(texts)
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(shingles(t)) for t in texts]
    kept = near_duplicates.keep_one_of_each(documents.unionAll(documents.limit(4)))
    assert kept.where("length(text) > 0").count() == len(set(components(texts)[2:]))


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24))
    vectors[100:160] = vectors[100]  # copies tie, and rank by id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24), (9060, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    by_query = {}
    for r in found:
        by_query.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(by_query) == set(range(0, 3000, 20))
    hits = 0
    for query, got in by_query.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:20]) & set(got))
    assert hits >= 0.9 * 20 * len(by_query)
    assert by_query[100] == list(range(101, 121))
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_small_blocks_are_searched_by_the_index():
    vectors = np.random.default_rng(4).normal(size=(500, 24))
    ids, k = np.arange(500), 20
    pivots = vectors[:128] / np.linalg.norm(vectors[:128], axis=1, keepdims=True)
    assert k < neighbours.count_reranked(500, k) < 500
    hits = 0
    for query, got, _ in neighbours.search_block(ids, vectors, ids[::20], vectors[::20], pivots, k):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:k]) & set(got.tolist()))
    assert hits >= 0.98 * k * 25


def test_pivots_differ_however_many_copies_there_are(spark):
    table = spark.range(200).select(F.array(F.col("id") + 1.0, F.lit(1.0)).alias("vector"))
    first = table.orderBy(F.xxhash64("vector")).limit(1)
    copies = first.crossJoin(spark.range(3000)).select("vector")
    pivots = neighbours.choose_pivots(table.unionAll(copies))
    assert len(np.unique(pivots, axis=0)) == neighbours.PIVOTS


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i % 17), ["a", "b", "c", None][i % 7 % 4]) for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(documents, keep=("doc_id", "source"))
    by_source = mix.groupBy("source").agg(F.first("target").alias("t"), F.first("source_size").alias("s"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    sizes = {r["source"]: r["s"] for r in by_source}
    assert sum(r["t"] for r in by_source) == pytest.approx(sum(sizes.values()))
    for r in by_source:
        assert r["t"] <= 3 * r["s"] + 1e-6 and abs(r["taken"] - r["t"]) <= 17
    assert sorted(mix.collect(), key=str) == sorted(mixing.mix_sources(documents, keep=("doc_id", "source")).collect(), key=str)
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_mix_with_a_source_without_words(spark):
    rows = [(i, "some words of a text", "full") for i in range(20)] + [(20, None, "empty"), (21, "", "empty"), (22, " \n", "empty")]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(mix) == 23 and sum(r["size"] * r["copies"] for r in mix) == 100
    assert {(r["source_size"], r["target"], r["copies"]) for r in mix if r["doc_id"] >= 20} == {(0, 0.0, 0)}


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hours: dt.datetime(2025, 1, 1) + dt.timedelta(hours=hours)
    schema = "record_id long, url string, captured_at timestamp, kind string, status int, digest string, headers map<string,string>"
    rows = [
        (1, "http://www.Site.example/a/", at(0), "response", 200, "d1", {"etag": "1", "server": "x"}),
        (2, "https://site.example/a#top", at(30), "revisit", 304, "d1", {"etag": "1", "date": "later", "server": "y"}),
        (3, "site.example/a", at(31), "response", 200, "d2", None),
        (4, "site.example/a", at(31), "revisit", 304, "d1", None),  # the response of the same time is no earlier one
        (5, "site.example/a", at(32), "revisit", 304, "d1", None),
        (6, "site.example/b", at(32), "revisit", 304, "d1", None),
        (7, None, None, "revisit", 304, None, None),
    ]
    found = {r["record_id"]: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {i: (r["outcome"], r["response_id"]) for i, r in found.items()} == {
        2: ("resolved", 1), 4: ("resolved", 1), 5: ("changed", None), 6: ("missing", None), 7: ("missing", None),
    }
    assert found[2]["headers"] == {"etag": "1", "date": "later", "server": "x"}


def test_addresses_of_one_page(spark):
    same = ["http://a.example/x/y?q=1", "https://www.A.example:443/%78/./y/?%71=1#end", "a.example/z/../x/y?q=1", "a.example/../x/b/%2e%2E/y?q=1"]
    other = ["a.example/x%2fy?q=1", "a.example/X/y?q=1", "a.example/x/y%", "a.example/x/.y?q=1", None]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(same + other)], "i int, u string")
    found = [r[0] for r in rows.orderBy("i").select(revisits.canonical_url(F.col("u"))).collect()]
    assert set(found[:4]) == {"a.example/x/y?q=1"}
    assert found[4:] == ["a.example/x%2Fy?q=1", "a.example/X/y?q=1", "a.example/x/y%", "a.example/x/.y?q=1", None]


def test_revisits_match_brute_force(spark):
    rng = np.random.default_rng(5)
    draw = lambda values, odd=0.1: None if rng.random() < odd else values[rng.integers(len(values))]
    start = dt.datetime(2025, 1, 1)
    times = [start + dt.timedelta(hours=int(h)) for h in range(60)]
    rows = [
        (i, draw(["a.example/1", "a.example/2", "b.example"]), draw(times), str(rng.choice(["response", "revisit"])), int(rng.choice([200, 404])), draw(["d1", "d2"]), None)
        for i in range(400)
    ]
    schema = "record_id long, url string, captured_at timestamp, kind string, status int, digest string, headers map<string,string>"
    found = {r["record_id"]: (r["outcome"], r["response_id"]) for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    expected = {}
    for i, url, at, kind, _, digest, _ in rows:
        if kind == "revisit":
            earlier = [(r[2], r[0], r[5]) for r in rows if r[3] == "response" and r[4] == 200 and None not in (url, at, r[2]) and r[1] == url and r[2] < at]
            _, response, theirs = max(earlier, key=lambda e: e[:2], default=(None, None, None))
            same = digest is not None and digest == theirs
            expected[i] = ("missing", None) if response is None else ("resolved", response) if same else ("changed", None)
    assert found == expected
