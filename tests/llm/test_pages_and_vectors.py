"""Web archives and nearest neighbours on small rows that the tests make."""

import base64
import gzip
import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkit.llm import neighbours, warc
from reelkit.llm.components import components


@pytest.mark.parametrize("least", [0, 4])
def test_archives_round_trip(spark, least):
    pages = [(5, "http://a/é x", "same page"), (2, None, "same page"), (9, "http://b", "same page"), (1, "u", None), (7, "u", ""),
             (3, "v", "abc"), (4, "v", "abc"), (6, "w", "<é>" * 200_000), (2, None, "same page")]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3), min_bytes=least)
    rows = warc.read_archives(files).collect()
    html = {i: (h or "").encode() for i, _, h in pages}
    assert sorted(r.page_id for r in rows) == sorted(i for i, _, _ in pages)
    for r in rows:
        data = html[r.page_id]
        first = min(i for i in html if html[i] == data)
        revisit = len(data) >= least and first != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", first) if revisit else ("response", None))
        assert r.payload_bytes == len(data) and r.payload == (None if revisit else data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_reader_rejects_damaged_archives():
    """The archives are damaged on purpose."""
    good = gzip.compress(warc.record(1, "u", b"payload")) + gzip.compress(warc.record(2, "u", b""))
    assert [r["payload"] for r in warc.read_records(io.BytesIO(good))] == [b"payload", b""]
    for bad in (good[:-20], gzip.compress(warc.record(1, "u", b"payload").replace(b"payload\r\n", b"pAyload\r\n")),
                gzip.compress(warc.record(1, "u", b"payload")[:-1])):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(bad)))


def test_walk_visits_pairs_by_summed_distance():
    rng = np.random.default_rng(2)
    a, b, sizes = rng.random(7), rng.random(5), rng.integers(0, 4, 35)
    want = [c for c in np.argsort((a[:, None] + b).ravel()) if sizes[c]]
    assert neighbours.walk(a, b, sizes, int(sizes.sum())) == want
    part = neighbours.walk(a, b, sizes, 10)
    assert part == want[:len(part)] and sizes[part].sum() >= 10 > sizes[part[:-1]].sum()


def vectors(spark, x):
    rows = [(i, [float(v) for v in row], 0) for i, row in enumerate(x)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score int")


def test_search_of_full_recall_is_exact_and_breaks_ties_by_id(spark):
    x = np.random.default_rng(3).normal(size=(300, 8)).astype(np.float32)
    x[100:160] = x[7]
    odd = spark.createDataFrame([(900, None, 0), (901, [0.0] * 8, 0), (902, [1.0] * 7 + [float("nan")], 0),
                                 (903, [1.0] * 7 + [None], 0), (920, [1.0], 0)], "vec_id bigint, embedding array<float>, score int")
    got = neighbours.search(vectors(spark, x).union(odd), F.col("vec_id") % 20 == 0, recall=1.0).collect()
    d = x.astype(np.float64)
    for q in range(0, 300, 20):
        s = [float(np.sum(d[q] * v)) for v in d]
        want = sorted((i for i in range(300) if i != q), key=lambda i: (-round(s[i], 12), i))[:20]
        rows = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.vec_id for r in rows] == want and all(abs(r.score - s[r.vec_id]) < 1e-12 for r in rows)
    assert len(got) == 15 * 20


@pytest.mark.parametrize("groups", [None, 30])
@pytest.mark.parametrize("n", [60, 3000])
def test_recall_is_met_at_every_size_and_clusters_need_shorter_walks(spark, monkeypatch, n, groups):
    rng, walks, measure = np.random.default_rng(4), [], neighbours.walk_length
    monkeypatch.setattr(neighbours, "walk_length", lambda *a, **kw: walks.append(measure(*a, **kw)) or walks[-1])
    x = rng.normal(size=(n, 16))
    if groups:
        x = rng.normal(size=(groups, 16))[rng.integers(0, groups, n)] + 0.1 * x
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    got = {}
    for r in neighbours.search(vectors(spark, x), F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    scores = x @ x.T
    np.fill_diagonal(scores, -9)
    assert {len(v) for v in got.values()} == {20} and len(got) == n // 20
    assert np.mean([len(got[q] & set(np.argsort(-scores[q])[:20].tolist())) / 20 for q in range(0, n, 20)]) >= 0.9
    assert n < 3000 or (walks[0] < n / 8 if groups else walks[0] > n / 8)


def test_search_of_few_or_no_vectors(spark):
    few = vectors(spark, np.eye(3))
    assert neighbours.search(few, F.col("vec_id") == 0).select("vec_id").collect() == [(1,), (2,)]
    assert neighbours.search(few.where("vec_id = 0"), F.col("vec_id") == 0).count() == 0
    assert neighbours.search(few.where("false"), F.col("vec_id") == 0).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(1, k) for k in range(2, 40)] + [(7, 7), (50, 51), (51, 50), (None, 3)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    groups = {}
    for node, root in roots.items():
        groups.setdefault(root, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(1, 40)), [50, 51], list(range(100, 161))]
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
