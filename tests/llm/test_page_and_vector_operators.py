"""WARC archives, URL verdicts and vector search: round trips, worked examples and brute force."""

from __future__ import annotations

import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import host_reputation, neighbours, warc

LONG = "<p>" + "x" * 200 + "</p>"


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(5, "http://a.org/1", LONG), (3, "http://a.org/2\r\nX: y", LONG), (9, None, LONG), (4, "u", None), (6, "u", ""),
            (7, "u", "short é"), (8, "u", "short é"), (None, "u", LONG), (10, "u", "y" * 400_000), (3, "http://a.org/2\r\nX: y", LONG)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archives_give_back_every_page(spark, pages):
    rows = warc.read_archives(warc.write_archives(pages, warc.archive_folder(pages))).collect()
    assert len(rows) == pages.count()
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    for r in rows:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha256(html[r.page_id]).hexdigest())
        copy = html[r.page_id] == LONG.encode() and r.page_id != 3
        assert (r.record_type, r.refers_to) == (("revisit", 3) if copy else ("response", None))
        assert r.payload == (None if copy else html[r.page_id])
    assert warc.read_archives(warc.write_archives(pages.limit(0), warc.archive_folder(pages))).count() == 0


def test_damaged_archives_are_reported():
    digest = hashlib.sha256(b"text").hexdigest()
    good = warc.record(1, "u", b"text", digest, None, False)
    assert [r["page_id"] for r in warc.read_records(io.BytesIO(good + good))] == [1, 1]
    with pytest.raises(ValueError, match="breaks off"):
        list(warc.read_records(io.BytesIO(good + good[:-20])))
    with pytest.raises(ValueError, match="payload digest"):
        list(warc.read_records(io.BytesIO(warc.record(1, "u", b"other", digest, None, False))))


def test_urls_rules_and_reputation(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/fr/": "allow"}
    urls = {"http://A.example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "https://example.org/en": ("example.org", "/en", "org/", "allow"),
            "https://badexample.org": ("badexample.org", "", None, "allow"),
            "http://x.com/fr/#a://b": ("x.com", "/fr/", "com/fr/", "allow"),
            "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    rows = [(i, u, False) for i, u in enumerate(urls)]
    rows += [(100 + i, "http://bad.spam.net/p", True) for i in range(60)] + [(200 + i, "http://good.net/p", False) for i in range(300)]
    rows += [(600, "http://spam.net/only", True), (601, "http://one.net/only", True), (602, "http://good.net/p", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    found = {r.page_id: r for r in host_reputation.judge_urls(pages, rules, F.col("bad")).collect()}
    assert len(found) == len(rows)
    for i, want in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == want
    assert found[100].verdict == "block" and found[200].verdict == found[602].verdict == "allow"
    assert found[601].verdict == "allow" and found[600].least_bad_share > found[601].least_bad_share
    assert host_reputation.judge_urls(pages.limit(0), rules, F.col("bad")).count() == 0


def test_hosts_lean_on_their_registered_domain(spark):
    rows = [(f"x{i}.bad.com.cn", True) for i in range(30)] + [("x.good.com.cn", True)]
    rows += [(f"y{i}.good.com.cn", False) for i in range(30)] + [(f"www.site{i}.com.cn", False) for i in range(30)]
    found = {r.host: r.least_bad_share for r in host_reputation.reputations(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert len(found) == len(rows) and found["x0.bad.com.cn"] > found["x.good.com.cn"]


def test_pages_of_one_site_count_together_whatever_port_or_final_dot(spark):
    hosts = ["spam.net", "spam.net:8080", "spam.net.", "me@spam.net.:80"]
    rows = [(i, f"http://{hosts[i % 4]}/p", True) for i in range(40)] + [(100 + i, f"http://10.{i % 2}.7.1/", i % 2 == 1) for i in range(80)]
    rows += [(200 + i, f"http://site{i}.net/p", False) for i in range(100)] + [(300, "http://[::1]:80/", False)]
    found = {r.page_id: r for r in host_reputation.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, bad boolean"), {"org/": "allow"}, F.col("bad")).collect()}
    assert len({found[i].least_bad_share for i in range(40)}) == 1 and found[0].verdict == "block"
    assert found[1].host == "spam.net:8080" and (found[100].verdict, found[101].verdict) == ("allow", "block")


def test_archive_paths_for_arrow():
    assert [warc.arrow_uri(p) for p in ("s3a://b/x", "s3n://b/x", "s3://b/x", "hdfs://n/x", "/x", "file:/x")] == [
        "s3://b/x", "s3://b/x", "s3://b/x", "hdfs://n/x", "file:///x", "file:/x"]


def test_registered_domains_follow_the_suffix_rules(spark):
    want = {"a.b.example.com": ("com", "example.com"), "a.b.co.kr": ("co.kr", "b.co.kr"), "com.tr": ("com.tr", "com.tr"),
            "a.b.c.ck": ("c.ck", "b.c.ck"), "a.www.ck": ("ck", "www.ck"), "ck": ("ck", "ck"), "": ("", ""), "10.0.1.1": ("[ip]", "10.0.1.1"),
            "a.b.unlisted": ("unlisted", "b.unlisted"), "a.b.公司.cn": ("公司.cn", "b.公司.cn"),
            "a.b.xn--55qx5d.cn": ("xn--55qx5d.cn", "b.xn--55qx5d.cn")}
    hosts = spark.createDataFrame([(h,) for h in want], "host string")
    found = host_reputation.with_domains(hosts, host_reputation.public_suffixes()).collect()
    assert {r.host: (r.suffix, r.domain) for r in found} == want and len(found) == len(want)


def _slow_nearest(ids, vectors, query, k):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    score = np.round(units @ units[ids.index(query)], 12)
    return sorted((-s, i) for s, i in zip(score, ids) if i != query)[:k]


def test_nearest_vectors_equal_brute_force_and_share_ties(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(60, 6))
    vectors[20:45] = vectors[20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist())]
    odd = [(100, None), (150, [0.0] * 6), (200, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (250, [float("nan")] * 6), (300, [1.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    for q in range(0, 60, 10):
        own = [r for r in found if r.query_id == q]
        want = _slow_nearest(list(range(60)), vectors, q, 5)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and [r.vec_id for r in own] == [i for _, i in want]
        assert np.allclose([r.score for r in own], [-s for s, _ in want])
    assert {r.query_id for r in found} == set(range(0, 60, 10))
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_nearest_among_clustered_vectors_by_few_parts(spark, monkeypatch):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(100, 16)).repeat(60, axis=0) + 0.2 * rng.normal(size=(6000, 16))
    visited, fit = [], neighbours.fit_router
    monkeypatch.setattr(neighbours, "fit_router", lambda *args: visited.append(fit(*args)) or visited[-1])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()}
    want = {(q, i) for q in range(0, 6000, 50) for _, i in _slow_nearest(list(range(6000)), vectors, q, 5)}
    assert len(found) == len(want) == 600 and len(found & want) >= 0.9 * len(want)
    assert visited[0][1] <= neighbours.LEAST_PARTS // 2


def test_learned_parts_find_clustered_neighbours():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(40, 16)).repeat(60, axis=0) + 0.2 * rng.normal(size=(2400, 16))
    router, visited = neighbours.fit_router(vectors[rng.permutation(2400)], 8, 0.95)
    units = neighbours.unit_rows(vectors)
    near, home, asked = neighbours.neighbour_graph(units, 5), router.best(units, 1)[:, 0], router.best(units, visited)
    assert visited < 8
    assert (home[near][:, :, None] == asked[:, None, :]).any(axis=2).mean() >= 0.9
    assert np.bincount(neighbours.balanced_parts(near, 8)).tolist() == [300] * 8
