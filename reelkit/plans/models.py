"""Model jobs: train, evaluate and save the hit classifier and the rating regressor; score requests.

Training data is one row per enriched movie and side, so it is bounded by the
catalog; scoring streams the request table through the saved pipelines in
one narrow stage. Trained bundles are written under the session's shared
folder and re-used by later scoring jobs of the same session and data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkit.functions import cast_list, pipe_list
from reelkit.operators import evaluate as ev
from reelkit.operators import features as fe
from reelkit.operators import labels as lb
from reelkit.operators import models as md
from reelkit.operators import splits as sp
from reelkit.operators import stats as st
from reelkit.plans.ratings import enforce_gate
from reelkit.session import fresh_work_dir, write_and_reread
from reelkit.sources import Tables, write_table
from reelkit.sources.tables import read_csv_records

_TRAINED: dict[tuple, str] = {}


def _side_inputs(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Per-side encoder inputs of enriched movies rated on that side, and the thresholds.

    Ratings are read once: all that follows starts from the written statistics of each movie and side.
    """
    sides = write_and_reread(lb.side_stats(sp.split_ratings(t.ratings)), "side_stats")
    thresholds = lb.hit_thresholds(sides.where(F.col("split") == "train"))
    labelled = lb.label_hits(sides.select("split", "movie_id", "avg_rating", "rating_count"), thresholds)
    inputs = md.movie_inputs(t.movies, t.enriched_movies).join(labelled, "movie_id")
    return inputs, thresholds


def _encode(inputs: DataFrame, label: str) -> DataFrame:
    labelled = inputs.withColumn("label", F.col(label).cast("double"))
    return fe.request_columns(labelled, "movie_id", keep=("split", "label"))


def train_classifier(spark: SparkSession, root: str, out_dir: str,
                     params: dict | None = None) -> tuple[md.Bundle, DataFrame]:
    """Fit the hit classifier on the training side and save it; return it with its test-side scores."""
    t = Tables(spark, root)
    inputs, thresholds = _side_inputs(t)
    write_table(thresholds, f"{out_dir}/thresholds")
    encoded = _encode(inputs, "hit")
    vocab = md.Vocabulary.from_tables(fe.genre_vocabulary(t.movies),
                                      fe.top_actors(t.enriched_movies, fe.STAR_VOCAB_CLASSIFIER))
    model = md.fit(encoded.where(F.col("split") == "train"), vocab, md.CLASSIFIER_NUMERIC, md.classifier(params))
    bundle = md.Bundle(model, vocab, md.CLASSIFIER_NUMERIC, spark.read.parquet(f"{out_dir}/thresholds"))
    bundle.save(f"{out_dir}/classifier")
    scored = md.hit_probability(model, encoded.where(F.col("split") == "test"))
    return bundle, scored.select("movie_id", F.col("label").cast("int").alias("label"), "probability",
                                 (F.col("probability") > 0.5).cast("int").alias("prediction"))


def hit_classifier_training_job(spark: SparkSession, root: str, out_dir: str | None = None,
                                params: dict | None = None) -> DataFrame:
    """Train, save and evaluate the hit classifier; return one scored row per test movie."""
    out = out_dir or fresh_work_dir(spark, "hit_classifier")
    _, scored = train_classifier(spark, root, out, params)
    write_table(scored, f"{out}/test_scores")
    scored = spark.read.parquet(f"{out}/test_scores")
    write_table(ev.confusion_matrix(scored), f"{out}/confusion_matrix")
    write_table(ev.roc_auc(scored.withColumn("score", F.col("probability"))), f"{out}/auc")
    _TRAINED[(spark.sparkContext.applicationId, root, "classifier")] = out
    return scored


def train_regressor(spark: SparkSession, root: str, out_dir: str,
                    params: dict | None = None) -> tuple[md.Bundle, DataFrame]:
    """Fit the rating regressor on the training side and save it; return it with its test-side predictions."""
    t = Tables(spark, root)
    inputs, _ = _side_inputs(t)
    encoded = _encode(inputs, "avg_rating")
    vocab = md.Vocabulary.from_tables(fe.genre_vocabulary(t.movies),
                                      fe.top_actors(t.enriched_movies, fe.STAR_VOCAB_REGRESSOR))
    model = md.fit(encoded.where(F.col("split") == "train"), vocab, md.REGRESSOR_NUMERIC, md.regressor(params))
    bundle = md.Bundle(model, vocab, md.REGRESSOR_NUMERIC)
    bundle.save(f"{out_dir}/regressor")
    return bundle, _predictions(model, encoded.where(F.col("split") == "test"))


def _predictions(model, encoded: DataFrame) -> DataFrame:
    return md.rating_prediction(model, encoded).select("movie_id", F.col("label").alias("actual"), "prediction")


def rating_regressor_training_job(spark: SparkSession, root: str, out_dir: str | None = None,
                                  params: dict | None = None, min_r2: float = ev.R2_GATE) -> DataFrame:
    """Train, save and evaluate the rating regressor; return its test-side predictions.

    The run fails if, over all rated movies, the predictions explain less than
    ``min_r2`` of the variance of the movies' mean ratings. Only a model that
    passed serves later scoring jobs.
    """
    out = out_dir or fresh_work_dir(spark, "rating_regressor")
    bundle, scored = train_regressor(spark, root, out, params)
    write_table(scored, f"{out}/test_predictions")
    scored = spark.read.parquet(f"{out}/test_predictions")
    write_table(ev.regression_metrics(scored), f"{out}/regression_metrics")
    t = Tables(spark, root)
    rated = md.movie_inputs(t.movies, t.enriched_movies).join(st.movie_stats(t.ratings), "movie_id")
    everything = _predictions(bundle.model, _encode(rated.withColumn("split", F.lit("all")), "avg_rating"))
    gate = ev.quality_gate(everything, min_r2=min_r2)
    write_table(gate, f"{out}/quality_gate")
    enforce_gate(spark.read.parquet(f"{out}/quality_gate"))
    _TRAINED[(spark.sparkContext.applicationId, root, "regressor")] = out
    return scored


_TRAINING = {"classifier": hit_classifier_training_job, "regressor": rating_regressor_training_job}


def _bundle_dir(spark: SparkSession, root: str, kind: str) -> str:
    """Folder of this session's saved bundle for ``kind``; without one its training job runs first, with its checks."""
    key = (spark.sparkContext.applicationId, root, kind)
    if key not in _TRAINED:
        _TRAINING[kind](spark, root)
    return _TRAINED[key]


def load_bundles(spark: SparkSession, root: str, classifier_dir: str | None = None,
                 regressor_dir: str | None = None) -> tuple[md.Bundle, md.Bundle]:
    """Load saved bundles (training them first when this session has none)."""
    cdir = classifier_dir or _bundle_dir(spark, root, "classifier")
    rdir = regressor_dir or _bundle_dir(spark, root, "regressor")
    return (md.Bundle.load(spark, f"{cdir}/classifier", with_thresholds=True),
            md.Bundle.load(spark, f"{rdir}/regressor"))


def _requests(t: Tables) -> DataFrame:
    return t.score_requests


def score_ratings(requests: DataFrame, regressor: md.Bundle) -> DataFrame:
    """Raw regressor output per request; the user's own rating is not an input."""
    cols = fe.request_columns(requests.withColumn("avg_rating", F.lit(None).cast("double")))
    return md.rating_prediction(regressor.model, cols).select("request_id", F.col("prediction").alias("_raw"))


def score_hits(requests: DataFrame, classifier: md.Bundle, regressor: md.Bundle, id_col: str = "request_id",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Two-stage cascade: rating input (given, else clipped regressor output, else 3.0), then the classifier.

    Each request passes both models in one go, with no join or shuffle. The columns ``keep`` are carried along.
    """
    encoded = fe.request_columns(requests.withColumn("avg_rating", F.lit(None).cast("double")), id_col,
                                 keep=(*keep, "user_rating"))
    rated = md.rating_prediction(regressor.model, encoded).withColumn("avg_rating", F.coalesce(
        F.col("user_rating"), md.clip_rating(F.col("prediction")), F.lit(3.0)))
    scored = md.hit_probability(classifier.model, rated.select(encoded.columns))
    p = F.col("probability")
    return scored.select(
        id_col, *keep, F.col("avg_rating").alias("rating_input"), "probability",
        F.when(p > 0.5, "Hit").otherwise("Flop").alias("label"),
        F.round(100 * F.greatest(p, 1 - p), 1).alias("confidence"))


def predict_hit_batch(spark: SparkSession, root: str, classifier_dir: str | None = None,
                      regressor_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score every hit-or-flop request with the saved regressor and classifier."""
    t = Tables(spark, root)
    clf, reg = load_bundles(spark, root, classifier_dir, regressor_dir)
    out = out_dir or fresh_work_dir(spark, "scored_requests")
    write_table(score_hits(_requests(t), clf, reg), f"{out}/scored_requests")
    return spark.read.parquet(f"{out}/scored_requests")


UPLOAD = "title string, year int, runtime int, genres string, cast string"


def score_csv(spark: SparkSession, path: str, classifier: md.Bundle, regressor: md.Bundle,
              out_dir: str | None = None) -> DataFrame:
    """Predict hit or flop for every record of an uploaded CSV file: (line, title, year, runtime, probability, label, confidence).

    The file has the columns of UPLOAD, genres and cast joined by '|'. The
    scored records are written, and returned with their line in the file.
    """
    records = read_csv_records(spark, path, StructType.fromDDL(UPLOAD))
    spread = records.repartition(spark.sparkContext.defaultParallelism, "line")
    requests = spread.select(
        "line", "title", F.col("year").alias("given_year"), F.col("runtime").alias("given_runtime"), "year", "runtime",
        pipe_list("genres").alias("genres"), cast_list("cast").alias("cast"), F.lit(None).cast("double").alias("user_rating"))
    scored = score_hits(requests, classifier, regressor, "line", ("title", "given_year", "given_runtime"))
    out = out_dir or fresh_work_dir(spark, "scored_csv")
    write_table(scored.select("line", "title", F.col("given_year").alias("year"), F.col("given_runtime").alias("runtime"),
                              "probability", "label", "confidence"), f"{out}/scored_records")
    return spark.read.parquet(f"{out}/scored_records")


def prerelease_backtest_job(spark: SparkSession, root: str, classifier_dir: str | None = None,
                            regressor_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Forecast movies as if they were not out yet, beside what test-side ratings say about them.

    The classifier gets the predicted rating in place of the real one. Also
    written: the confusion matrix and the rating error of the forecast.
    """
    out = out_dir or fresh_work_dir(spark, "prerelease_backtest")
    models = load_bundles(spark, root, classifier_dir, regressor_dir)
    inputs, _ = _side_inputs(Tables(spark, root))
    movies = (inputs.where(F.col("split") == "test").withColumn("user_rating", F.lit(None).cast("double"))
              .withColumnsRenamed({"avg_rating": "actual_rating", "hit": "actual_hit"}))
    scored = score_hits(movies, *models, "movie_id", ("actual_rating", "actual_hit"))
    write_table(scored.select("movie_id", "actual_rating", "actual_hit", F.col("rating_input").alias("predicted_rating"), "probability",
                              (F.col("probability") > 0.5).cast("int").alias("predicted_hit")), f"{out}/forecast")
    forecast = spark.read.parquet(f"{out}/forecast")
    write_table(ev.confusion_matrix(forecast.withColumnsRenamed({"actual_hit": "label", "predicted_hit": "prediction"})),
                f"{out}/confusion_matrix")
    write_table(ev.regression_metrics(forecast.withColumnsRenamed({"actual_rating": "actual", "predicted_rating": "prediction"})),
                f"{out}/rating_error")
    return forecast


def predict_rating_batch(spark: SparkSession, root: str, regressor_dir: str | None = None) -> DataFrame:
    """Predicted average rating of every request, clipped to [0, 5] and rounded to one decimal."""
    t = Tables(spark, root)
    rdir = regressor_dir or _bundle_dir(spark, root, "regressor")
    reg = md.Bundle.load(spark, f"{rdir}/regressor")
    raw = score_ratings(_requests(t), reg)
    return raw.select("request_id", F.round(md.clip_rating(F.col("_raw")), 1).alias("predicted_rating"))


def model_bundle_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the models as trained in this session and of their saved-and-reloaded copies, side by side."""
    t = Tables(spark, root)
    out = fresh_work_dir(spark, "bundles")
    clf, _ = train_classifier(spark, root, out)
    reg, _ = train_regressor(spark, root, out)
    clf2, reg2 = load_bundles(spark, root, out, out)
    requests = _requests(t)
    a = score_hits(requests, clf, reg).select("request_id", "probability", "rating_input")
    b = score_hits(requests, clf2, reg2).select("request_id", F.col("probability").alias("probability_reloaded"),
                                                F.col("rating_input").alias("_ri2"))
    ra = score_ratings(requests, reg).withColumnRenamed("_raw", "rating")
    rb = score_ratings(requests, reg2).withColumnRenamed("_raw", "rating_reloaded")
    joined = a.join(b, "request_id").join(ra, "request_id").join(rb, "request_id")
    same = (F.col("probability") == F.col("probability_reloaded")) & (F.col("rating") == F.col("rating_reloaded"))
    return joined.select("request_id", "probability", "probability_reloaded", "rating", "rating_reloaded",
                         same.alias("same"))


def feature_importance(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Classifier importances rolled up into feature groups; the top ``k`` groups."""
    cdir = _bundle_dir(spark, root, "classifier")
    clf = md.Bundle.load(spark, f"{cdir}/classifier")
    names = md.feature_names(clf.vocab, clf.numeric)
    importances = clf.model.stages[-1].featureImportances.toArray().tolist()
    groups = md.grouped_importances(names, importances)[:k]
    return spark.createDataFrame(groups, "group string, importance double")
