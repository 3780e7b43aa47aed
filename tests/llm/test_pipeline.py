"""The corpus pipeline on a few documents that the test makes, with repeated and null ids."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp
from reelkit.llm import bpe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng, n=80):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good documents are prose, bad ones are symbols; the labels say so."""
    rng, path = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    good = [(k, prose(rng), "en", f"s{k % 3}", 0) for k in range(60)]
    bad = [(100 + k, "## $$ " * 40 + str(k), "en", "s1", 0) for k in range(60)]
    same, own = prose(rng), prose(rng)
    # Copies under one id, beside a text of its own under that id; copies and a text under null ids.
    odd = [(200, same, "en", "s0", 0), (7, same, "en", "s0", 0), (7, own, "en", "s0", 0),
           (None, same, "en", "s0", 0), (None, own + " and more of it all", "en", None, 0), (201, None, "en", "s2", 0)]
    spark.createDataFrame(good + bad + odd, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(d[0], int(d[0] < 100), 0) for d in good + bad]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, good, same, own


def test_each_stage_keeps_what_it_should(spark, folder):
    path, good, same, own = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = cp.keep_good(spark, docs, path).collect()
    assert {d[1] for d in good} <= {r.text for r in kept} and not any((r.text or "").startswith("##") for r in kept)
    single = cp.keep_one_of_each_group(spark, docs.where("text not like '#%'"), path).collect()
    texts = [r.text for r in single]
    assert texts.count(same) == 1 and texts.count(own) == 1 and {d[1] for d in good} <= set(texts)
    assert any(r.doc_id is None and r.text.startswith(own) for r in single)
    mixed = cp.mix_sources(spark, docs, path)
    assert mixed.columns == list(cp.COLUMNS) and mixed.where("doc_id is null").count() > 0
    most = mixed.groupBy("doc_id", "text").count().agg(F.max("count")).first()[0]
    assert 1 <= most <= 3


def test_the_whole_run_returns_the_ids_of_kept_texts(spark, folder):
    path, good, same, own = folder
    tokens = bpe._worker_tokens(bpe.rank_lines())
    texts = [b"".join(tokens[i] for i in np.frombuffer(r.token_ids, "<u4").tolist()).decode() for r in cp.run(spark, path).collect()]
    assert set(texts) <= {d[1] for d in good} | {same, own, own + " and more of it all"} and len(set(texts)) > 40


def test_no_documents(spark, folder, tmp_path):
    path = str(tmp_path)
    spark.read.parquet(f"{folder[0]}/documents.parquet").limit(0).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{folder[0]}/labels.parquet").limit(0).write.parquet(f"{path}/labels.parquet")
    assert cp.run(spark, path).count() == 0
