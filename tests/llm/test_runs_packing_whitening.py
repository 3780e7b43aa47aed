"""Periodic runs, packing and whitening against brute-force versions on small rows that the tests make."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelkit.llm import jobs, packing, periodicity, whitening

SCHEMA = "doc_id bigint, text string, runs string, tokens string, id bigint, part string"
ODD = [None, "", " \t\n", "one", "a " * 30, "a b " * 9 + "c", "é" * 300, "x" * 5000, "tab\x0bform\x0cfeed \x85 nbsp\xa0 end",
       "日本語 テキスト 123", "Don't STOP we'll ''s 3½", "<|endoftext|> ÀÉ̀ İ ΣΣ ×÷"]


def table(spark, texts, ids=None):
    """Documents with more columns, whose names clash with those of results."""
    rows = [(i, t, "x", "y", 7, "z") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_runs(words, least):
    """All maximal stretches of each period, the smallest period of each."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i - start + p >= max(least, 2 * p):
                found.setdefault((start, i - start + p), p)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng):
    n, some = rng.choice([0, 1, 5, 30, 90]), rng.choice([1, 2, 3, 20])
    words = [str(rng.randrange(some)) for _ in range(n)]
    a, p = rng.randrange(n + 1), rng.randint(1, 10)
    return words if rng.random() < .4 else [words[i] if i < a + p else words[a + (i - a) % p] for i in range(n)]


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    rng = random.Random(5)
    texts = ODD + [" ".join(repetitive(rng)) for _ in range(300)] + ["u v w " * 2000 + "x"]
    for least in (3, 12):
        rows = periodicity.find_runs(table(spark, texts), least).collect()
        assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
        for r in rows:
            words = (texts[r.doc_id] or "").encode().split()
            want = plain_runs(words, least)
            repeated = {i for s, n, p in want for i in range(s + p, s + n)}
            assert [tuple(x) for x in r.runs] == want
            assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in repeated)


def test_run_digests_choose_the_longest_run_and_are_never_null(spark):
    rows = jobs.periodic_run_digests(periodicity.find_runs(table(spark, [None, "a " * 12 + "b " * 20 + "c d " * 10]))).collect()
    empty, full = sorted(rows, key=lambda r: r.doc_id)
    assert (empty.n_runs, empty.start, empty.length, empty.period, empty.exponent_milli) == (0, None, None, None, None)
    assert (full.n_runs, full.start, full.length, full.period, full.exponent_milli) == (3, 12, 20, 1, 20000)
    assert empty.runs_sha256 == empty.collapsed_sha256 and None not in full


def test_extensions_equal_direct_comparison():
    rng = np.random.default_rng(1)
    for size in (1, 2, 9, 200):
        s = rng.integers(0, 2, size)
        a, b = (x.ravel() for x in np.meshgrid(np.arange(size), np.arange(size)))
        a, b = a[a != b], b[a != b]
        want = [next((k for k in range(size) if max(i, j) + k == size or s[i + k] != s[j + k]), size) for i, j in zip(a, b)]
        assert periodicity.Extensions(s).common(a, b).tolist() == want


@pytest.mark.parametrize("lengths", [{1: 1}, {5: 3, 2: 7}, {17: 40}, {32: 9, 31: 9, 1: 2}, dict.fromkeys(range(1, 33), 50), {}])
def test_plan_places_every_token_once_without_padding(lengths):
    held, taken = {}, {}
    for source, start, rank, count, length, sequence, offset in packing.plan(lengths, 32).tolist():
        for k in range(count):
            held.setdefault(sequence + k, []).append((offset, length))
            taken.setdefault((source, rank + k), []).append((start, length))
    assert sorted(taken) == sorted((n, k) for n, c in lengths.items() for k in range(c))
    ends = [(sum(n for _, n in spans), spans) for spans in held.values()] + [(n, taken[n, k]) for n, k in taken]
    for total, spans in ends:
        assert [a for a, _ in sorted(spans)] == [sum(n for b, n in spans if b < a) for a, _ in sorted(spans)] and total
    sizes = sorted((sum(n for _, n in spans) for spans in held.values()), reverse=True)
    tokens = sum(n * c for n, c in lengths.items())
    assert sizes == [32] * (tokens // 32) + [1 << b for b in range(5, -1, -1) if tokens % 32 >> b & 1]


def test_packed_pieces_rebuild_every_document(spark):
    rng = random.Random(3)
    texts = ODD + [" ".join("".join(rng.choices("etaoinshr,.é7", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 90)))
                   for _ in range(80)]
    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    public.encode_special_tokens = True
    rows = packing.pack(table(spark, texts), capacity=64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert sorted(by_doc) == list(range(len(texts)))
    for i, pieces in by_doc.items():
        ids, at = np.array([*public.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    sizes = []
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        sizes.append(at)
    assert max(sizes) == 64 and all(n == 64 or n.bit_count() == 1 for n in sizes) and len(sizes) <= sum(sizes) // 64 + 6


def test_packing_keeps_rows_of_repeated_and_null_ids(spark):
    rows = packing.pack(table(spark, ["a b", "a b", "c", None], [1, 1, None, None]), capacity=8).collect()
    assert sorted((str(r.doc_id), r.length) for r in rows) == [("1", 3), ("1", 3), ("None", 1), ("None", 2)]


def test_empty_tables(spark):
    assert periodicity.find_runs(table(spark, ["x"]).limit(0)).count() == 0
    assert packing.pack(table(spark, ["x"]).limit(0)).count() == 0
    none = spark.createDataFrame([(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0])], "vec_id int, embedding array<double>")
    assert whitening.whiten(none).count() == 0 and whitening.whiten(none.limit(0)).count() == 0


@pytest.mark.parametrize("d,k", [(6, 4), (24, 5)])
def test_whitened_vectors_equal_a_direct_decomposition(spark, d, k):
    x = np.random.default_rng(d).normal(size=(300, d)) * np.linspace(90, 10, d) // 1 + 1_000_000
    x[50:90] = x[7]
    rows = [(i, [int(v) for v in row], "x") for i, row in enumerate(x)] + [(900, None, "x"), (901, [5, None] * (d // 2), "x"), (902, [1], "x")]
    data = spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>, whitened string").repartition(3)
    got = sorted(whitening.whiten(data, k).collect(), key=lambda r: (r.vec_id, r.component))
    assert [(r.vec_id, r.component) for r in got] == [(i, c + 1) for i in range(300) for c in range(k)]
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ axes[:, ::-1][:, :k] / np.sqrt(values[::-1][:k])
    have = np.array([r.whitened for r in got]).reshape(300, k)
    assert np.abs(have * np.sign((have * want).sum(0)) - want).max() < 1e-8
    assert np.allclose([r.explained for r in got[:k]], values[::-1][:k] / values.sum(), rtol=1e-10)
    assert got[0].identity_error < 1e-9 and {r.n for r in got} == {300}
    sums = [sum(int(row[j]) for row in x) for j in range(d)]
    assert [int(r.deviation) for r in got[::k]] == [sum((300 * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]


def test_whitening_of_vectors_that_vary_in_few_directions(spark):
    x = np.outer(np.arange(40) - 3.0, [1, 2, 0, 1])
    rows = spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(x)], "vec_id bigint, embedding array<double>")
    assert {r.component for r in whitening.whiten(rows).collect()} == {1}
    assert whitening.whiten(rows.withColumn("embedding", F.array(F.lit(2.0), F.lit(3.0)))).count() == 0
    big = np.array([[4 * 10 ** 9, 1], [0, 0]])
    assert whitening._square_sums(big) == [16 * 10 ** 18 + 1, 0]
