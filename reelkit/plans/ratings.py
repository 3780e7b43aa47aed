"""Rating jobs: statistics, profiles, splits, labels, evaluation and the quality gate.

The scored tables used by the evaluation jobs are a stand-in that needs no
model: the training-side mean of a movie scores its test-side label. This
keeps the evaluation jobs testable against exact SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import evaluate as ev
from reelkit.operators import labels as lb
from reelkit.operators import splits as sp
from reelkit.operators import stats as st
from reelkit.plans import sqlparts as q
from reelkit.session import fresh_work_dir
from reelkit.sources import Tables, write_table


def movie_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, count and sample standard deviation of valid ratings per movie."""
    return st.movie_stats(Tables(spark, root).ratings)


MOVIE_STATS_SQL = q.with_(q.VALID, q.STATS) + "SELECT * FROM stats"


def attach_stats(spark: SparkSession, root: str, how: str = "left") -> DataFrame:
    """Catalog joined to per-movie stats; ``left`` keeps unrated movies with zeros."""
    t = Tables(spark, root)
    return st.attach_stats(t.movies, st.movie_stats(t.ratings), how)


ATTACH_STATS_SQL = q.with_(q.VALID, q.STATS) + """
SELECT m.movie_id, m.title, coalesce(s.avg_rating, 0) AS avg_rating,
       coalesce(s.rating_count, 0) AS rating_count, coalesce(s.rating_std, 0) AS rating_std
FROM movies m LEFT JOIN stats s USING (movie_id)
"""


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the catalog and the ratings."""
    t = Tables(spark, root)
    return st.dataset_profile(t.movies, t.ratings)


DATASET_PROFILE_SQL = """
SELECT m.movies, r.ratings, r.users, r.ratings / m.movies AS ratings_per_movie,
       r.ratings / r.users AS ratings_per_user, r.min_rating, r.max_rating
FROM (SELECT count(*) AS movies FROM movies) m,
     (SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, min(rating) AS min_rating,
             max(rating) AS max_rating FROM ratings) r
"""


def merge_chunk_stats(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-movie average and count merged from partial chunk statistics, written as one table."""
    path = f"{out_dir or fresh_work_dir(spark, 'merged_stats')}/movie_stats"
    write_table(st.merge_partial_stats(Tables(spark, root).chunk_stats), path)
    return spark.read.parquet(path)


MERGE_CHUNK_STATS_SQL = """
SELECT movie_id,
       sum(mean * count) FILTER (WHERE mean IS NOT NULL AND count > 0)
         / sum(count) FILTER (WHERE mean IS NOT NULL AND count > 0) AS avg_rating,
       avg(mean) AS avg_rating_unweighted, sum(count)::BIGINT AS num_ratings,
       count(DISTINCT chunk) AS chunks
FROM chunk_stats GROUP BY movie_id
"""


def popular_subset(spark: SparkSession, root: str, n: int = 10000) -> DataFrame:
    """Ratings rows of the ``n`` most rated movies."""
    return st.popular_subset(Tables(spark, root).ratings, n)


POPULAR_SUBSET_SQL = """
WITH top AS (SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
             ORDER BY count(*) DESC, movie_id LIMIT 10000)
SELECT user_id, movie_id, rating, ts FROM ratings WHERE movie_id IN (SELECT movie_id FROM top)
"""


def interaction_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Movie-by-user cells with summed ratings and dense indices."""
    return st.interaction_matrix(Tables(spark, root).ratings)


INTERACTION_MATRIX_SQL = """
WITH cells AS (SELECT movie_id, user_id, sum(rating) AS rating FROM ratings
               WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id, user_id)
SELECT movie_id, user_id, rating,
       dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_index,
       dense_rank() OVER (ORDER BY user_id) - 1 AS user_index
FROM cells
"""


def split_users(spark: SparkSession, root: str) -> DataFrame:
    """Every ratings row with its user's side of an 80/20 user split."""
    return sp.split_users(Tables(spark, root).ratings)


SPLIT_USERS_SQL = f"""
SELECT user_id, movie_id, rating,
       CASE WHEN {q.unit_hash("'42:' || user_id")} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM ratings
"""


def split_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the rating split: sizes, means, distinct keys and overlaps."""
    t = Tables(spark, root)
    return sp.split_audit(sp.split_ratings(t.ratings), t.movies)


SPLIT_AUDIT_SQL = q.with_(q.SPLIT) + """
, u AS (SELECT user_id, max((split = 'train')::INT) tr, max((split = 'test')::INT) te FROM split GROUP BY user_id)
, mv AS (SELECT movie_id, max((split = 'train')::INT) tr, max((split = 'test')::INT) te FROM split GROUP BY movie_id)
SELECT count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows,
       avg(rating) FILTER (WHERE split = 'train') AS train_mean, avg(rating) FILTER (WHERE split = 'test') AS test_mean,
       abs(avg(rating) FILTER (WHERE split = 'train') - avg(rating) FILTER (WHERE split = 'test')) AS mean_gap,
       (SELECT sum(tr) FROM u) AS train_users, (SELECT sum(te) FROM u) AS test_users,
       (SELECT sum(tr) FROM mv) AS train_movies, (SELECT sum(te) FROM mv) AS test_movies,
       (SELECT count(*) FILTER (WHERE tr = 1 AND te = 1) / count(*) FROM u) AS user_overlap,
       (SELECT count(*) FILTER (WHERE tr = 1 AND te = 1) FROM mv) / (SELECT count(*) FROM movies) AS movie_overlap
FROM split
"""


def _train_test(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t, lb.side_stats(sp.split_ratings(t.ratings))


def hit_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Exact medians of training-side average rating and rating count."""
    _, sides = _train_test(spark, root)
    return lb.hit_thresholds(sides.where(F.col("split") == "train"))


HIT_THRESHOLDS_SQL = q.with_(q.SPLIT, q.SIDE_STATS, q.THRESHOLDS) + "SELECT * FROM thresholds"


def approx_hit_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Hit thresholds from a quantile sketch with rank error below 0.1% of the movies."""
    _, sides = _train_test(spark, root)
    return lb.approx_hit_thresholds(sides.where(F.col("split") == "train"))


def labelled_movies(t: Tables, sides: DataFrame) -> DataFrame:
    """Catalog movies labelled hit or flop on each side with training thresholds."""
    thresholds = lb.hit_thresholds(sides.where(F.col("split") == "train"))
    catalog = sides.join(t.movies.select("movie_id"), "movie_id", "left_semi")
    return lb.label_hits(catalog.select("split", "movie_id", "avg_rating", "rating_count"), thresholds)


def label_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hit or flop per side and rated catalog movie."""
    t, sides = _train_test(spark, root)
    return labelled_movies(t, sides)


LABEL_HITS_SQL = q.with_(q.SPLIT, q.SIDE_STATS, q.THRESHOLDS, q.LABELS) + "SELECT * FROM labels"


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of hits and flops per side."""
    t, sides = _train_test(spark, root)
    return lb.label_balance(labelled_movies(t, sides))


LABEL_BALANCE_SQL = q.with_(q.SPLIT, q.SIDE_STATS, q.THRESHOLDS, q.LABELS) + """
SELECT split, hit, count(*) AS movies, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM labels GROUP BY split, hit
"""


def lookup_table(spark: SparkSession, root: str) -> DataFrame:
    """Serving lookup: per-side summaries of rated catalog movies."""
    t, sides = _train_test(spark, root)
    return sp.lookup_table(sides, t.movies)


LOOKUP_TABLE_SQL = q.with_(q.SPLIT, q.SIDE_STATS) + f"""
SELECT s.split, s.movie_id, m.title, s.avg_rating, s.rating_count, {q.year('m.title')} AS year, m.genres
FROM side_stats s JOIN movies m USING (movie_id)
"""


def scored_standin(t: Tables, sides: DataFrame) -> DataFrame:
    """Per catalog movie rated on both sides: test label, train-mean score, prediction."""
    labels = labelled_movies(t, sides)
    test = labels.where(F.col("split") == "test").select("movie_id", F.col("hit").alias("label"))
    train = labels.where(F.col("split") == "train").select(
        "movie_id", (F.col("avg_rating") / 5).alias("score"))
    return (test.join(train, "movie_id")
            .withColumn("prediction", (F.col("score") > 0.5).cast("int")))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    t, sides = _train_test(spark, root)
    return scored_standin(t, sides)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and ratios of the scored stand-in."""
    return ev.confusion_matrix(_scored(spark, root))


SCORED_PREFIX = q.with_(q.SPLIT, q.SIDE_STATS, q.THRESHOLDS, q.LABELS, q.SCORED)

CONFUSION_MATRIX_SQL = SCORED_PREFIX + """
, c AS (SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
               count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
               count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
               count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM scored)
SELECT tn, fp, fn, tp,
       CASE WHEN tn + fp + fn + tp > 0 THEN (tp + tn) / (tn + fp + fn + tp) ELSE 0 END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
FROM c
"""


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted means."""
    return ev.classification_report(_scored(spark, root))


CLASSIFICATION_REPORT_SQL = SCORED_PREFIX + """
, c AS (SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
               count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
               count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
               count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM scored)
, pc AS (
  SELECT '0' AS class, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r, tn + fp AS support FROM c
  UNION ALL
  SELECT '1', CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END, tp + fn FROM c)
, f AS (SELECT class, p AS precision, r AS recall,
               CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1, support FROM pc)
SELECT * FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
"""


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of the scored stand-in at every distinct score."""
    return ev.roc_curve(_scored(spark, root))


ROC_CURVE_SQL = SCORED_PREFIX + """
, g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM scored GROUP BY score)
, tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM g)
SELECT 'inf'::DOUBLE AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM tot
UNION ALL
SELECT score, CASE WHEN N > 0 THEN sum(neg) OVER w / N END, CASE WHEN P > 0 THEN sum(pos) OVER w / P END
FROM g, tot WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of the scored stand-in, ties counted half."""
    return ev.roc_auc(_scored(spark, root))


ROC_AUC_SQL = SCORED_PREFIX + """
, pos AS (SELECT score FROM scored WHERE label = 1), neg AS (SELECT score FROM scored WHERE label = 0)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
  (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) FROM pos p, neg n)
  / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
"""


def _regression_standin(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sides = lb.side_stats(sp.split_ratings(t.ratings)).join(t.movies.select("movie_id"), "movie_id", "left_semi")
    test = sides.where(F.col("split") == "test").select("movie_id", F.col("avg_rating").alias("actual"))
    train = sides.where(F.col("split") == "train").select("movie_id", F.col("avg_rating").alias("prediction"))
    return test.join(train, "movie_id")


REGRESSION_STANDIN_CTE = """reg AS (
  SELECT te.movie_id, te.avg_rating AS actual, tr.avg_rating AS prediction
  FROM side_stats te JOIN side_stats tr ON te.movie_id = tr.movie_id AND te.split = 'test' AND tr.split = 'train'
  WHERE te.movie_id IN (SELECT movie_id FROM movies))"""


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE, MAE and R² of the train-mean stand-in predicting test means."""
    return ev.regression_metrics(_regression_standin(spark, root))


REGRESSION_METRICS_SQL = q.with_(q.SPLIT, q.SIDE_STATS, REGRESSION_STANDIN_CTE) + """
SELECT count(*) AS n, avg((prediction - actual) ^ 2) AS mse, sqrt(avg((prediction - actual) ^ 2)) AS rmse,
       avg(abs(prediction - actual)) AS mae,
       CASE WHEN var_pop(actual) * count(*) <> 0
            THEN 1 - sum((prediction - actual) ^ 2) / (var_pop(actual) * count(*)) END AS r2
FROM reg
"""


def model_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """R² gate over the scored stand-in; raises when the gate fails."""
    verdict = ev.quality_gate(_regression_standin(spark, root))
    return enforce_gate(verdict)


def enforce_gate(verdict: DataFrame) -> DataFrame:
    """Evaluate the one-row verdict and raise if it did not pass."""
    row = verdict.first()
    if row is None or not row["passed"]:
        raise RuntimeError(f"quality gate failed: R2={None if row is None else row['r2']}")
    return verdict


MODEL_QUALITY_GATE_SQL = q.with_(q.SPLIT, q.SIDE_STATS, REGRESSION_STANDIN_CTE) + """
, m AS (SELECT count(*) AS n_rows,
        CASE WHEN var_pop(actual) * count(*) <> 0
             THEN 1 - sum((prediction - actual) ^ 2) / (var_pop(actual) * count(*)) END AS r2 FROM reg)
SELECT n_rows, r2, coalesce(r2 >= 0.1, false) AS passed FROM m
"""


def approx_distinct_raters(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct raters per movie from a HyperLogLog++ sketch with relative error ``rsd``."""
    rows = Tables(spark, root).ratings.where(F.col("movie_id").isNotNull())
    return rows.groupBy("movie_id").agg(F.approx_count_distinct("user_id", rsd).alias("raters_est"))


def lite_model_build(spark: SparkSession, root: str, n: int = 10000, out_dir: str | None = None) -> DataFrame:
    """Interaction table of the ``n`` most rated movies with dense indices; writes it and its index maps."""
    from reelkit.sources import write_table
    out = out_dir or fresh_work_dir(spark, "lite_model")
    table = st.lite_interactions(Tables(spark, root).ratings, n)
    write_table(table, f"{out}/interactions")
    table = spark.read.parquet(f"{out}/interactions")
    write_table(table.select("movie_id", "movie_index").distinct(), f"{out}/movie_index")
    write_table(table.select("user_id", "user_index").distinct(), f"{out}/user_index")
    return table


LITE_MODEL_BUILD_SQL = """
WITH rows AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL),
top AS (SELECT movie_id FROM rows GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 10000),
cells AS (SELECT movie_id, user_id, sum(rating) AS rating FROM rows WHERE movie_id IN (SELECT movie_id FROM top)
          GROUP BY movie_id, user_id)
SELECT movie_id, user_id, rating, (dense_rank() OVER (ORDER BY movie_id) - 1)::INTEGER AS movie_index,
       (dense_rank() OVER (ORDER BY user_id) - 1)::INTEGER AS user_index
FROM cells
"""
