"""Trained models, their gate and the scoring of requests and uploads, by their laws."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from reelkit.plans import models
from reelkit.session import fresh_work_dir
from reelkit.sources import Tables
from reelkit.sources.tables import read_csv_records

TITLES = ["", " a ", "a,b", 'a"b', "two\nlines", "a\r\nb", "back\\", '\\"', "#x", '"', '""', "null", "é|ü", "last"]


@pytest.fixture(scope="module")
def bundles(spark, odd):
    return models.load_bundles(spark, odd)


def test_a_rejected_regressor_serves_no_requests(spark, small, monkeypatch):
    monkeypatch.setattr(models, "_TRAINED", {})
    monkeypatch.setitem(models._TRAINING, "regressor",
                        lambda spark, root: models.rating_regressor_training_job(spark, root, min_r2=0.99))
    with pytest.raises(Exception):
        models.predict_rating_batch(spark, small)
    assert models._TRAINED == {}


def test_scores_follow_the_models_and_their_rules(spark, odd, bundles):
    hits = {r.request_id: r for r in models.predict_hit_batch(spark, odd).collect()}
    ratings = {r.request_id: r.predicted_rating for r in models.predict_rating_batch(spark, odd).collect()}
    requests = spark.read.parquet(f"{odd}/score_requests.parquet").collect()
    assert len(requests) == len(hits) == len(ratings)
    same = {}
    for q in requests:
        r, rating = hits[q.request_id], ratings[q.request_id]
        assert 0 <= rating <= 5 and round(rating, 1) == rating
        assert r.rating_input == q.user_rating if q.user_rating is not None else abs(r.rating_input - rating) <= 0.0501
        assert 0 <= r.probability <= 1 and (r.label == "Hit") == (r.probability > 0.5)
        assert abs(r.confidence - 100 * max(r.probability, 1 - r.probability)) <= 0.0501
        content = (q.year, q.runtime, tuple(q.genres), tuple(q.cast), q.cast_size)
        assert same.setdefault(content, rating) == rating


def test_forecasts_see_no_ratings_of_their_own_movies(spark, odd, bundles):
    """Against the test-side scores of the training jobs, which know the real outcome."""
    out = fresh_work_dir(spark, "backtest")
    rows = {r.movie_id: r for r in models.prerelease_backtest_job(spark, odd, out_dir=out).collect()}
    trained = {r.movie_id: r for r in models.rating_regressor_training_job(spark, odd).collect()}
    labels = {r.movie_id: r.label for r in models.hit_classifier_training_job(spark, odd).collect()}
    assert rows.keys() == trained.keys() == labels.keys()
    for m, r in rows.items():
        assert abs(r.actual_rating - trained[m].actual) < 1e-9 and r.actual_hit == labels[m]
        assert abs(r.predicted_rating - min(max(trained[m].prediction, 0), 5)) < 1e-9
        assert 0 <= r.probability <= 1 and r.predicted_hit == (r.probability > 0.5)
    assert spark.read.parquet(f"{out}/confusion_matrix").count() > 0 and spark.read.parquet(f"{out}/rating_error").count() == 1


def test_one_pass_scoring_has_no_join_or_shuffle(spark, odd, bundles):
    requests = spark.read.parquet(f"{odd}/score_requests.parquet")
    plan = models.score_hits(requests, *bundles)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_reloaded_models_give_the_same_scores(spark, small):
    rows = models.model_bundle_roundtrip(spark, small)
    assert rows.count() > 0 and rows.where(~F.col("same")).isEmpty()


def test_uploaded_records_keep_their_text_order_and_scores(spark, tmp_path, bundles):
    path = tmp_path / "upload.csv"
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        out.writerow(["title", "year", "runtime", "genres", "cast"])
        for k, title in enumerate(TITLES):
            out.writerow([title, 2000 + k % 2 if k % 3 else None, None, "Drama| |Comedy", "nan" if k % 2 else ""])
    records = read_csv_records(spark, str(path), StructType.fromDDL(models.UPLOAD)).collect()
    assert [(r.line, r.title) for r in records] == list(enumerate(TITLES, 1))
    scored = models.score_csv(spark, str(path), *bundles, out_dir=fresh_work_dir(spark, "csv_test")).orderBy("line").collect()
    assert [(r.line, r.title, r.year, r.runtime) for r in scored] == [(r.line, r.title, r.year, r.runtime) for r in records]
    assert len({(r.year, r.probability) for r in scored}) == len({r.year for r in scored})


def test_training_inputs_do_not_read_ratings_again(spark, odd):
    inputs, thresholds = models._side_inputs(Tables(spark, odd))
    for frame in (inputs, thresholds):
        assert not any("/ratings.parquet" in name for name in frame.inputFiles())
