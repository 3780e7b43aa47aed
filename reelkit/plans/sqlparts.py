"""Shared pieces of the reference SQL used to test the jobs on DuckDB.

Each query module states the result of its job as plain SQL over the landed
tables (``movies``, ``ratings``, ...). The pieces below are the common
definitions those statements share, written once.
"""

# Year and clean title of a title column.
YEAR = "CASE WHEN regexp_extract({t}, '\\((\\d{{4}})\\)', 1) <> '' THEN CAST(regexp_extract({t}, '\\((\\d{{4}})\\)', 1) AS INTEGER) END"
CLEAN = "trim(CASE WHEN regexp_extract({t}, '\\((\\d{{4}})\\)', 1) <> '' THEN regexp_extract({t}, '^(.*?)\\(\\d{{4}}\\)', 1) ELSE {t} END)"

# Pipe-joined text as a list of trimmed, non-blank entries.
PIPE_LIST = "list_filter(list_transform(string_split(coalesce({t}, ''), '|'), lambda x: trim(x)), lambda x: x <> '')"
CAST_LIST = "CASE WHEN {t} = 'nan' THEN []::VARCHAR[] ELSE " + PIPE_LIST + " END"

# Runtime text as a number; junk, NaN and infinities are missing.
RUNTIME = "CASE WHEN isfinite(TRY_CAST(trim({t}) AS DOUBLE)) THEN TRY_CAST(trim({t}) AS DOUBLE) END"

# Keyed hash in [0, 1) of a text key.
UNIT_HASH = "(CAST(('0x' || substr(md5({k}), 1, 8)) AS BIGINT) / 4294967296.0)"


def year(t: str) -> str:
    return YEAR.format(t=t)


def clean(t: str) -> str:
    return CLEAN.format(t=t)


def pipe_list(t: str) -> str:
    return PIPE_LIST.format(t=t)


def cast_list(t: str) -> str:
    return CAST_LIST.format(t=t)


def runtime(t: str) -> str:
    return RUNTIME.format(t=t)


def unit_hash(k: str) -> str:
    return UNIT_HASH.format(k=k)


# One enriched row per movie: greatest (cast, runtime, tmdb_genres), NULL lowest.
ENRICHED_ONE = """enriched_one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id
      ORDER BY "cast" DESC NULLS LAST, runtime DESC NULLS LAST, tmdb_genres DESC NULLS LAST) AS rn
    FROM enriched_movies) WHERE rn = 1)"""

# Valid ratings and per-movie statistics.
VALID = """valid AS (
  SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5.0)"""
STATS = """stats AS (
  SELECT movie_id, avg(rating) AS avg_rating, count(*) AS rating_count,
         coalesce(stddev_samp(rating), 0) AS rating_std
  FROM valid GROUP BY movie_id)"""

# The train/test split of valid half-star ratings.
SPLIT = """split AS (
  SELECT user_id, movie_id, rating, ts,
         CASE WHEN """ + unit_hash("'42:' || user_id || ':' || movie_id") + """ < 0.2
              THEN 'test' ELSE 'train' END AS split
  FROM ratings
  WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2))"""
SIDE_STATS = """side_stats AS (
  SELECT split, movie_id, avg(rating) AS avg_rating, count(*) AS rating_count
  FROM split GROUP BY split, movie_id)"""
THRESHOLDS = """thresholds AS (
  SELECT median(avg_rating)::DOUBLE AS rating_threshold, median(rating_count)::DOUBLE AS count_threshold
  FROM side_stats WHERE split = 'train')"""
LABELS = """labels AS (
  SELECT s.split, s.movie_id, s.avg_rating, s.rating_count,
         CASE WHEN s.avg_rating >= t.rating_threshold AND s.rating_count >= t.count_threshold
              THEN 1 ELSE 0 END AS hit
  FROM side_stats s CROSS JOIN thresholds t
  WHERE s.movie_id IN (SELECT movie_id FROM movies))"""
# Scored stand-in: train-side mean as the score of the test-side label.
SCORED = """scored AS (
  SELECT te.movie_id, te.hit AS label, tr.avg_rating / 5 AS score,
         CASE WHEN tr.avg_rating / 5 > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM labels te JOIN labels tr ON te.movie_id = tr.movie_id
  WHERE te.split = 'test' AND tr.split = 'train')"""


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
