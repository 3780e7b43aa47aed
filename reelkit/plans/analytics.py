"""Analytics jobs: genre rules, yearly trends, cluster summaries and the map sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import catalog as cat
from reelkit.operators import clusters as cl
from reelkit.operators import mining as mn
from reelkit.operators import stats as st
from reelkit.operators import trends as tr
from reelkit.plans import sqlparts as q
from reelkit.plans.catalog import HYBRID_CTE, MERGED_GENRES_CTE
from reelkit.session import fresh_work_dir
from reelkit.sources import Tables, write_table


def frequent_genre_sets(spark: SparkSession, root: str, min_support: float = 0.05) -> DataFrame:
    """Catalog genre sets held together by at least ``min_support`` of the movies."""
    return mn.frequent_sets(mn.genre_baskets(Tables(spark, root).movies), min_support)


def _subsets_sql(min_support: float) -> str:
    return f"""baskets AS (SELECT movie_id, list_distinct({q.pipe_list('genres')}) AS items FROM movies),
subsets AS (
  SELECT movie_id, list_sort(list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1)) AS items
  FROM (SELECT movie_id, items, unnest(range(1, (1 << len(items))::BIGINT)) AS mask FROM baskets)),
freq AS (
  SELECT items, len(items)::INTEGER AS size, count(*) / (SELECT count(*) FROM movies) AS support
  FROM subsets GROUP BY items HAVING count(*) >= {min_support} * (SELECT count(*) FROM movies))"""


FREQUENT_GENRE_SETS_SQL = "WITH " + _subsets_sql(0.05) + "\nSELECT items, size, support FROM freq"


def genre_rules_job(spark: SparkSession, root: str, out_dir: str | None = None,
                    min_support: float = 0.05, min_confidence: float = 0.2, k: int = 50) -> DataFrame:
    """Mine genre rules, write the frequent sets and the top rules, return the rules table."""
    out = out_dir or fresh_work_dir(spark, "genre_rules")
    sets = frequent_genre_sets(spark, root, min_support)
    write_table(sets, f"{out}/frequent_itemsets")
    sets = spark.read.parquet(f"{out}/frequent_itemsets")
    rules = mn.top_rules(mn.association_rules(sets, min_confidence), k)
    write_table(rules, f"{out}/rules")
    return spark.read.parquet(f"{out}/rules")


GENRE_RULES_JOB_SQL = "WITH " + _subsets_sql(0.05) + """,
splits AS (
  SELECT list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedents,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequents, support
  FROM (SELECT items, support, unnest(range(1, (1 << size)::BIGINT - 1)) AS mask FROM freq WHERE size >= 2)),
rules AS (
  SELECT s.antecedents, s.consequents, s.support, s.support / a.support AS confidence,
         s.support / a.support / c.support AS lift
  FROM splits s JOIN freq a ON a.items = s.antecedents JOIN freq c ON c.items = s.consequents)
SELECT antecedents, consequents, support, confidence, lift FROM rules WHERE confidence >= 0.2
ORDER BY lift DESC, confidence DESC, array_to_string(antecedents, '|'), array_to_string(consequents, '|')
LIMIT 50
"""


def trend_report_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Yearly release trends for 1920-2025 with 5-row smoothing, written and returned."""
    t = Tables(spark, root)
    trends = tr.smooth_trends(tr.yearly_trends(t.movies, t.ratings, t.enriched_movies))
    out = out_dir or fresh_work_dir(spark, "trends")
    write_table(trends, f"{out}/trends")
    return spark.read.parquet(f"{out}/trends")


TREND_REPORT_JOB_SQL = q.with_(q.ENRICHED_ONE) + f"""
, era AS (SELECT movie_id, {q.year('title')} AS year FROM movies WHERE {q.year('title')} BETWEEN 1920 AND 2025),
cnt AS (SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id),
y AS (
  SELECT era.year, coalesce(sum(cnt.n), 0)::BIGINT AS total_ratings, avg({q.runtime('e.runtime')}) AS avg_runtime,
         avg(len({q.cast_list('e."cast"')})) AS avg_cast_size, count(*) AS movie_count
  FROM era JOIN enriched_one e USING (movie_id) LEFT JOIN cnt USING (movie_id) GROUP BY era.year)
SELECT *, avg(avg_runtime) OVER w AS smooth_runtime, avg(avg_cast_size) OVER w AS smooth_cast_size
FROM y WINDOW w AS (ORDER BY year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of fixed clusters (movie id modulo 8) over the hybrid catalog."""
    t = Tables(spark, root)
    hyb = cat.hybrid_catalog(t.movies, st.movie_stats(t.ratings), t.enriched_movies)
    return cl.cluster_profile(hyb.withColumn("cluster", F.pmod("movie_id", F.lit(8))))


CLUSTER_PROFILE_SQL = q.with_(q.VALID, q.STATS, q.ENRICHED_ONE, MERGED_GENRES_CTE, HYBRID_CTE) + """
, c AS (SELECT *, (movie_id % 8)::INTEGER AS cluster FROM hybrid),
g AS (SELECT cluster, genre, row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, genre) AS rn
      FROM (SELECT cluster, unnest(genres) AS genre FROM c) GROUP BY cluster, genre)
SELECT c.cluster, count(*) AS size, avg(avg_rating) AS avg_rating, avg(runtime) AS avg_runtime,
       (SELECT genre FROM g WHERE g.cluster = c.cluster AND rn = 1) AS top_genre
FROM c GROUP BY c.cluster
"""


def cluster_examples(spark: SparkSession, root: str) -> DataFrame:
    """Four most rated titles of each fixed cluster (movie id modulo 8)."""
    t = Tables(spark, root)
    counts = st.rating_counts(t.movies, t.ratings)
    return cl.cluster_examples(counts.withColumn("cluster", F.pmod("movie_id", F.lit(8))))


CLUSTER_EXAMPLES_SQL = q.with_(q.VALID) + """
, c AS (SELECT m.movie_id, m.title, (m.movie_id % 8)::INTEGER AS cluster,
               (SELECT count(*) FROM valid v WHERE v.movie_id = m.movie_id) AS rating_count FROM movies m),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY rating_count DESC, movie_id) AS rank FROM c)
SELECT cluster, rank::INTEGER AS rank, movie_id, title, rating_count FROM r WHERE rank <= 4
"""


def head_tail_sample(spark: SparkSession, root: str, n: int = 3000) -> DataFrame:
    """Most rated half plus a keyed-hash half of the rest, for a 2-D map."""
    t = Tables(spark, root)
    return cl.head_tail_sample(st.rating_counts(t.movies, t.ratings).select("movie_id", "rating_count"), n)


HEAD_TAIL_SAMPLE_SQL = q.with_(q.VALID) + """
, c AS (SELECT m.movie_id, (SELECT count(*) FROM valid v WHERE v.movie_id = m.movie_id) AS rating_count FROM movies m),
h AS (SELECT movie_id, rating_count, 'head' AS part FROM c ORDER BY rating_count DESC, movie_id LIMIT 1500),
tl AS (SELECT movie_id, rating_count, 'tail' AS part FROM c WHERE movie_id NOT IN (SELECT movie_id FROM h)
       ORDER BY md5('42:' || movie_id), movie_id LIMIT 1500)
SELECT * FROM h UNION ALL SELECT * FROM tl
"""
