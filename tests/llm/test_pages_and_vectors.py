"""URL verdicts, WARC archives and vector search on small rows."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from gridspark.llm import url_filter, vector_search, warc


def test_rules_and_hosts(spark):
    urls = ["HTTP://WWW.Example.COM/en/a?x=1", "http://m.example.com/en/", "http://example.com/de/", "http://a.net/es/1",
            "http://notexample.com", "http://x.org?u=/en/", None, "no scheme", "http://b.net#/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("label", F.lit("x"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got[0] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert got[1] == ("m.example.com", "/en/", "example.com/en/", "block")
    assert got[2] == ("example.com", "/de/", "com/", "allow") and got[3] == ("a.net", "/es/1", "net/es/", "block")
    assert got[4][:3] == ("notexample.com", "", None) and got[5][:3] == ("x.org", "", None)
    assert got[6][:3] == got[7][:3] == ("", "", None) and got[8][:3] == ("b.net", "", None)
    assert all(v in ("allow", "block") for *_, v in got.values())
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, rules=()).collect()} == {"allow"}


def test_suffixes_of_few_urls_have_statistics(spark):
    suffixes = [a + b for a in "abcdef" for b in "uvwxyz"]
    rules = tuple((f"{s}/k", "block" if i % 2 else "allow") for i, s in enumerate(suffixes))
    urls = [f"http://host.{s}/{'k' if n < 12 else 'm'}{n * 7919 % 1000:03}" for s in suffixes for n in range(16)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    free = url_filter.judge_urls(pages, rules=rules).where("rule is null").collect()
    right = [r.verdict == ("block" if suffixes.index(r.host[-2:]) % 2 else "allow") for r in free]
    assert len(right) == 4 * len(suffixes) and sum(right) > 0.95 * len(right)


def test_trees_learn_from_ruled_urls(spark):
    """Invented URLs: blocked ones have long digit paths, so unruled ones like them are blocked."""
    rows = [(i, f"http://s{i % 9}.{tld}/{'7' * 30 if i % 2 else 'about'}") for i, tld in
            enumerate(["com"] * 300 + ["org"] * 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    verdicts = url_filter.judge_urls(pages, rules=(("com/", "allow"), ("com/777", "block"))).where("rule is null").collect()
    assert np.mean([(r.verdict == "block") == bool(r.page_id % 2) for r in verdicts]) > 0.95


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é" * 400
    pages = [(1, "http://a/?q=é x", big), (2, None, big), (3, "http://b", None), (4, "http://c", "small"), (5, "d\r\nX: y", "small"),
             (6, "http://e", big), (7, "http://f", "\r\n\r\n" * 300)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(0))
    index = warc.write_archives(frame, f"file://{tmp_path}/archive")
    got = {r.page_id: r for r in warc.read_records(index, f"file://{tmp_path}/archive").collect()}
    for page_id, _, html in pages:
        data, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = page_id in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", 6) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == data
    some = warc.read_records(index.where("page_id in (3, 7)"), f"file://{tmp_path}/archive")
    assert {r.page_id for r in some.collect()} == {3, 7}
    assert warc.write_archives(frame.limit(0), f"file://{tmp_path}/none").count() == 0


def test_archives_keep_pages_without_an_id(spark, tmp_path):
    big, other = "<p>" * 500, "<q>" * 500
    big_id = (1 << 60) + 1                       # a float would lose its last digit
    pages = spark.createDataFrame([(None, "a", big), (big_id, "b", big), (3, "c", big), (3, "c", big), (None, "d", other),
                                   (None, "e", other)], "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archive"
    got = sorted((r.url, r.page_id, r.record_type, r.refers_to)
                 for r in warc.read_records(warc.write_archives(pages, folder), folder).collect())
    assert got == [("a", None, "revisit", big_id), ("b", big_id, "response", None), ("c", 3, "revisit", big_id),
                   ("c", 3, "revisit", big_id), ("d", None, "response", None), ("e", None, "response", None)]


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 90)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(vector_search, "STEP", 16)
    rng = np.random.default_rng(2)
    vectors = (rng.normal(0, 0.3, (400, 12)) * rng.lognormal(0, 0.8, (400, 1))).astype(np.float32)
    vectors[50:60] = vectors[40]                     # ties
    odd = [(1000, None), (1001, [1.0, None] * 6), (1002, [float("nan")] * 12), (1003, [1.0] * 3), (1004, []), (None, [1.0] * 12)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("width", F.lit("x"))
    got = {}
    asked = frame.where("vec_id % 4 = 0 or vec_id = 1003")
    for r in vector_search.nearest(frame, asked.union(asked)).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(vectors.astype(float) * 256).astype(int)
    for q in range(0, 400, 4):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        assert got[q] == [(i, scores[i]) for i in best]
    assert len(got) == 100
    assert vector_search.nearest(frame.limit(0), frame).count() == 0
