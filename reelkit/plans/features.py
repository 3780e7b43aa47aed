"""Feature jobs: vocabularies, flags, request encoding, scalers, target encoding, baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import catalog as cat
from reelkit.operators import encoding as enc
from reelkit.operators import features as fe
from reelkit.operators import labels as lb
from reelkit.operators import splits as sp
from reelkit.operators import stats as st
from reelkit.functions import title_year
from reelkit.plans import sqlparts as q
from reelkit.plans.catalog import HYBRID_CTE, MERGED_GENRES_CTE
from reelkit.sources import Tables


def encode_genres(spark: SparkSession, root: str) -> DataFrame:
    """Long-form one-hot catalog genres with their sorted vocabulary index."""
    return fe.encode_genres(Tables(spark, root).movies)


GENRE_VOCAB_CTE = f"""gvocab AS (
  SELECT genre, (row_number() OVER (ORDER BY genre) - 1)::INTEGER AS genre_index
  FROM (SELECT DISTINCT unnest({q.pipe_list('genres')}) AS genre FROM movies))"""

ENCODE_GENRES_SQL = q.with_(GENRE_VOCAB_CTE) + f"""
SELECT DISTINCT m.movie_id, v.genre, v.genre_index, 1 AS value
FROM (SELECT movie_id, unnest({q.pipe_list('genres')}) AS genre FROM movies) m JOIN gvocab v USING (genre)
"""


def top_actors(spark: SparkSession, root: str, n: int = fe.STAR_VOCAB_CLASSIFIER) -> DataFrame:
    """Most credited actors of the enriched catalog."""
    return fe.top_actors(Tables(spark, root).enriched_movies, n)


CASTS_CTE = f"""casts AS (
  SELECT DISTINCT movie_id, unnest({q.cast_list('"cast"')}) AS actor FROM enriched_one)"""


def _top_actors_cte(n: int) -> str:
    return f"""stars AS (
  SELECT row_number() OVER (ORDER BY credits DESC, actor) AS rank, actor, credits FROM (
    SELECT actor, count(*) AS credits FROM casts GROUP BY actor ORDER BY credits DESC, actor LIMIT {n}))"""


TOP_ACTORS_SQL = q.with_(q.ENRICHED_ONE, CASTS_CTE, _top_actors_cte(500)) + "SELECT rank, actor, credits FROM stars"


def encode_stars(spark: SparkSession, root: str) -> DataFrame:
    """Long-form flags of top-500 actors in each enriched movie's cast."""
    enriched = Tables(spark, root).enriched_movies
    return fe.encode_stars(enriched, fe.top_actors(enriched, fe.STAR_VOCAB_CLASSIFIER))


ENCODE_STARS_SQL = q.with_(q.ENRICHED_ONE, CASTS_CTE, _top_actors_cte(500)) + """
SELECT c.movie_id, c.actor, (s.rank - 1)::INTEGER AS star_index, 1 AS value FROM casts c JOIN stars s USING (actor)
"""


def top_genres(spark: SparkSession, root: str, n: int = 20, min_count: int = 100) -> DataFrame:
    """Most common merged genres held by at least ``min_count`` movies."""
    t = Tables(spark, root)
    return fe.top_genres(t.movies, t.enriched_movies, n, min_count)


TOP_GENRES_CTE = """topg AS (
  SELECT row_number() OVER (ORDER BY movies DESC, genre) AS rank, genre, movies FROM (
    SELECT genre, count(*) AS movies FROM (SELECT unnest(genres) AS genre FROM merged)
    GROUP BY genre HAVING count(*) >= 100 ORDER BY movies DESC, genre LIMIT 20))"""

TOP_GENRES_SQL = q.with_(q.ENRICHED_ONE, MERGED_GENRES_CTE, TOP_GENRES_CTE) + "SELECT * FROM topg"


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Score requests encoded into the training feature layout, long form."""
    t = Tables(spark, root)
    requests = t.score_requests.withColumnRenamed("user_rating", "avg_rating")
    return fe.encode_requests(requests, fe.genre_vocabulary(t.movies),
                              fe.top_actors(t.enriched_movies, fe.STAR_VOCAB_CLASSIFIER))


ASSEMBLE_FEATURES_SQL = q.with_(GENRE_VOCAB_CTE, q.ENRICHED_ONE, CASTS_CTE, _top_actors_cte(500)) + """
, req AS (
  SELECT request_id, coalesce(year, 2000)::DOUBLE AS year, coalesce(runtime, 95)::DOUBLE AS runtime,
         coalesce(user_rating, 0)::DOUBLE AS avg_rating,
         list_filter(list_transform(coalesce("cast", []), lambda x: trim(x)), lambda x: x IS NOT NULL AND x <> '') AS cl,
         cast_size, genres FROM score_requests)
SELECT request_id, 'year' AS feature, year AS value FROM req WHERE year <> 0
UNION ALL SELECT request_id, 'runtime', runtime FROM req WHERE runtime <> 0
UNION ALL SELECT request_id, 'avg_rating', avg_rating FROM req WHERE avg_rating <> 0
UNION ALL SELECT request_id, 'cast_size', coalesce(cast_size, len(cl))::DOUBLE FROM req
  WHERE coalesce(cast_size, len(cl)) <> 0
UNION ALL SELECT DISTINCT request_id, 'genre:' || g, 1.0 FROM (
  SELECT request_id, CASE WHEN starts_with(g0, 'genre_') THEN substr(g0, 7) ELSE g0 END AS g
  FROM (SELECT request_id, unnest(coalesce(genres, [])) AS g0 FROM req)) WHERE g IN (SELECT genre FROM gvocab)
UNION ALL SELECT DISTINCT request_id, 'star:' || a, 1.0 FROM (SELECT request_id, unnest(cl) AS a FROM req)
  WHERE a IN (SELECT actor FROM stars)
"""


def feature_parity_check(spark: SparkSession, root: str) -> DataFrame:
    """Features that differ between the table-path and request-path encodings (none expected)."""
    t = Tables(spark, root)
    gv = fe.genre_vocabulary(t.movies)
    sv = enc.movie_casts(t.enriched_movies).select("actor").distinct()
    left = fe.encode_requests(fe.enriched_as_table_rows(t.movies, t.enriched_movies), gv, sv, "movie_id")
    right = fe.encode_requests(fe.enriched_as_requests(t.movies, t.enriched_movies), gv, sv, "movie_id")
    return fe.feature_parity(left, right)


def scale_minmax(spark: SparkSession, root: str) -> DataFrame:
    """Min-max scaled numeric features of the hybrid catalog."""
    t = Tables(spark, root)
    hyb = cat.hybrid_catalog(t.movies, st.movie_stats(t.ratings), t.enriched_movies)
    hyb = hyb.withColumnRenamed("year_filled", "year")
    return fe.scale_minmax(hyb, ["year", "avg_rating", "rating_count", "runtime", "cast_size"])


def _minmax(c: str) -> str:
    x = f"coalesce({c}::DOUBLE, 0)"
    return (f"CASE WHEN max({x}) OVER () > min({x}) OVER () THEN ({x} - min({x}) OVER ()) / "
            f"(max({x}) OVER () - min({x}) OVER ()) ELSE 0.0 END")


SCALE_MINMAX_SQL = q.with_(q.VALID, q.STATS, q.ENRICHED_ONE, MERGED_GENRES_CTE, HYBRID_CTE) + f"""
SELECT movie_id, {_minmax('year_filled')} AS year, {_minmax('avg_rating')} AS avg_rating,
       {_minmax('rating_count')} AS rating_count, {_minmax('runtime')} AS runtime,
       {_minmax('cast_size')} AS cast_size
FROM hybrid
"""


def scale_standard(spark: SparkSession, root: str) -> DataFrame:
    """Standardised popularity, rating, runtime and year of the hybrid catalog."""
    t = Tables(spark, root)
    hyb = cat.hybrid_catalog(t.movies, st.movie_stats(t.ratings), t.enriched_movies, avg_default=3.0)
    hyb = (hyb.withColumnRenamed("year_filled", "year")
           .withColumn("log_count", F.log1p(F.col("rating_count").cast("double"))))
    return fe.scale_standard(hyb, ["year", "avg_rating", "log_count", "runtime"])


def _std(x: str) -> str:
    return (f"CASE WHEN stddev_pop({x}) OVER () > 0 THEN ({x} - avg({x}) OVER ()) / stddev_pop({x}) OVER () "
            f"ELSE 0.0 END")


SCALE_STANDARD_SQL = q.with_(q.VALID, q.STATS, q.ENRICHED_ONE, MERGED_GENRES_CTE, HYBRID_CTE) + f"""
, h AS (SELECT movie_id, year_filled, CASE WHEN rating_count = 0 THEN 3.0 ELSE avg_rating END AS avg_rating,
               ln(1 + rating_count) AS log_count, runtime FROM hybrid)
SELECT movie_id, {_std('year_filled')} AS year, {_std('avg_rating')} AS avg_rating,
       {_std('log_count')} AS log_count, {_std('runtime')} AS runtime FROM h
"""


def _train_enriched(t: Tables):
    """Per-side averages of enriched movies and their distinct cast names."""
    one_ids = cat.enriched_latest(t.enriched_movies).select("movie_id")
    sides = lb.side_stats(sp.split_ratings(t.ratings)).join(one_ids, "movie_id", "left_semi")
    train = sides.where(F.col("split") == "train").select("movie_id", "avg_rating")
    return one_ids, sides, train, enc.movie_casts(t.enriched_movies)


def actor_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean training-side average rating of each actor's enriched movies."""
    _, _, train, casts = _train_enriched(Tables(spark, root))
    return enc.actor_scores(train, casts)


ENRICHED_SIDES_CTE = """eside AS (
  SELECT * FROM side_stats WHERE movie_id IN (SELECT movie_id FROM enriched_one))"""
ACTOR_SCORES_CTE = """ascore AS (
  SELECT c.actor, avg(e.avg_rating) AS score, count(*) AS movies
  FROM casts c JOIN eside e ON e.movie_id = c.movie_id AND e.split = 'train' GROUP BY c.actor)"""
ENCODING_PREFIX = q.with_(q.SPLIT, q.SIDE_STATS, q.ENRICHED_ONE, CASTS_CTE, ENRICHED_SIDES_CTE, ACTOR_SCORES_CTE)

ACTOR_SCORES_SQL = ENCODING_PREFIX + "SELECT actor, score, movies FROM ascore"


def cast_rating_potential(spark: SparkSession, root: str, leave_one_out: bool = False) -> DataFrame:
    """Target-encoded cast of every enriched movie, falling back to the training mean."""
    ids, _, train, casts = _train_enriched(Tables(spark, root))
    return enc.cast_rating_potential(ids, casts, train, leave_one_out)


POTENTIAL_CTE = """g AS (SELECT avg(avg_rating) AS g FROM eside WHERE split = 'train'),
pot AS (
  SELECT e.movie_id, coalesce(p.pot, (SELECT g FROM g)) AS potential, coalesce(p.n, 0)::INTEGER AS scored_actors
  FROM (SELECT DISTINCT movie_id FROM enriched_one) e LEFT JOIN (
    SELECT c.movie_id, avg(a.score) AS pot, count(*) AS n FROM casts c JOIN ascore a USING (actor)
    GROUP BY c.movie_id) p USING (movie_id))"""

CAST_RATING_POTENTIAL_SQL = ENCODING_PREFIX + ", " + POTENTIAL_CTE + "\nSELECT * FROM pot"


def encoding_diagnostics_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-side diagnostics of the cast rating potential feature."""
    ids, sides, train, casts = _train_enriched(Tables(spark, root))
    feature = enc.cast_rating_potential(ids, casts, train)
    return enc.encoding_diagnostics(feature, sides.select("split", "movie_id", "avg_rating"),
                                    enc.global_mean(train))


ENCODING_DIAGNOSTICS_JOB_SQL = ENCODING_PREFIX + ", " + POTENTIAL_CTE + """
SELECT e.split, count(*) AS n, avg(p.potential) AS mean, stddev_samp(p.potential) AS std,
       min(p.potential) AS min, max(p.potential) AS max,
       avg((p.potential = (SELECT g FROM g))::DOUBLE) AS fallback_share,
       avg((p.scored_actors > 0)::DOUBLE) AS coverage, corr(p.potential, e.avg_rating) AS corr
FROM eside e JOIN pot p USING (movie_id) GROUP BY e.split
"""


def linear_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares baselines of average rating on cast potential, and on potential and year."""
    t = Tables(spark, root)
    ids, sides, train, casts = _train_enriched(t)
    feature = enc.cast_rating_potential(ids, casts, train)
    years = cat.enriched_latest(t.enriched_movies).select(
        "movie_id", F.coalesce(title_year("title"), F.lit(2000)).cast("double").alias("year"))
    frame = sides.join(feature, "movie_id").join(years, "movie_id")
    tr = frame.where(F.col("split") == "train")
    te = frame.where(F.col("split") == "test")
    one = enc.least_squares(tr, te, ["potential"]).select(F.lit("potential").alias("variant"), "*")
    two = enc.least_squares(tr, te, ["potential", "year"]).select(F.lit("potential_year").alias("variant"), "*")
    return one.unionByName(two)


LINEAR_BASELINE_SQL = ENCODING_PREFIX + ", " + POTENTIAL_CTE + f"""
, f AS (SELECT e.split, e.avg_rating AS y, p.potential AS x1,
               coalesce({q.year('o.title')}, 2000)::DOUBLE AS x2
        FROM eside e JOIN pot p USING (movie_id) JOIN enriched_one o USING (movie_id)),
m AS (SELECT var_pop(x1) s11, var_pop(x2) s22, covar_pop(x1, x2) s12, covar_pop(x1, y) s1y, covar_pop(x2, y) s2y,
             avg(x1) m1, avg(x2) m2, avg(y) my FROM f WHERE split = 'train'),
fits AS (
  SELECT 'potential' AS variant, s1y / s11 AS b1, NULL::DOUBLE AS b2, my - s1y / s11 * m1 AS b0 FROM m
  UNION ALL
  SELECT 'potential_year', (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12),
         (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12),
         my - (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) * m1
            - (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) * m2 FROM m)
SELECT fits.variant, b1 AS coef_potential, b2 AS coef_year, b0 AS intercept,
       avg((b0 + b1 * x1 + coalesce(b2, 0) * x2 - y) ^ 2) AS mse,
       1 - sum((b0 + b1 * x1 + coalesce(b2, 0) * x2 - y) ^ 2) / (var_pop(y) * count(*)) AS r2,
       var_pop(y) AS target_variance
FROM fits, f WHERE f.split = 'test' GROUP BY fits.variant, b0, b1, b2
"""
