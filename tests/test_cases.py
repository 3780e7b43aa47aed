"""Hand-worked cases and properties of the operators, on small rows built here."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelkit.operators import catalog as cat
from reelkit.operators import mining as mn
from reelkit.operators import ranking as rk
from reelkit.operators import stats as st
from reelkit.operators import trends as tr

MOVIES = "movie_id bigint, title string, genres string"
ENRICHED = "movie_id bigint, title string, genres string, runtime string, cast string, tmdb_genres string"
RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint, loaded_at timestamp_ntz"


def test_titles_give_year_and_clean_title(spark):
    df = spark.createDataFrame([(1, "Alpha (1995)", "Drama"), (2, "Beta", "Drama"),
                                (3, "Gamma (1984) (2001)", "Drama"), (4, "Lantern, The (1994) ", "War")], MOVIES)
    got = {r.movie_id: (r.year, r.clean_title) for r in cat.parse_title(df).collect()}
    assert got == {1: (1995, "Alpha"), 2: (None, "Beta"), 3: (1984, "Gamma"), 4: (1994, "Lantern, The")}


def test_cast_lists_drop_blanks_and_nan(spark):
    df = spark.createDataFrame([(1, "t", "A", "100", " A ||B", None), (2, "t", "A", None, None, ""),
                                (3, "t", "A", "abc", "nan", "X")], ENRICHED)
    got = {r.movie_id: (r.cast, r.cast_size) for r in cat.parse_lists(df).collect()}
    assert got == {1: (["A", "B"], 2), 2: ([], 0), 3: ([], 0)}


def test_runtime_defaults_keep_a_real_zero(spark):
    df = spark.createDataFrame([("abc",), (None,), ("0",), ("112.0",)], "runtime string")
    df = df.withColumn("avg_rating", F.lit(None).cast("double")).withColumn(
        "rating_count", F.lit(None).cast("bigint")).withColumn("rating_std", F.lit(None).cast("double"))
    assert [r.runtime for r in cat.fill_defaults(df).collect()] == [95.0, 95.0, 0.0, 112.0]


def test_median_fill_interpolates(spark):
    movies = spark.createDataFrame([(1, "A (1990)", "D"), (2, "B (1991)", "D"), (3, "C", "D")], MOVIES)
    enriched = spark.createDataFrame([], ENRICHED)
    got = {r.movie_id: r.year_filled for r in cat.impute_median(movies, enriched).collect()}
    assert got[3] == 1990.5


def test_movie_stats_sample_std(spark):
    df = spark.createDataFrame([(1, 10, 3.0, 1, None), (2, 10, 5.0, 1, None), (1, 20, 4.0, 1, None),
                                (1, 30, 7.0, 1, None)], RATINGS)
    got = {r.movie_id: (r.avg_rating, r.rating_count, round(r.rating_std, 6)) for r in st.movie_stats(df).collect()}
    assert got == {10: (4.0, 2, 1.414214), 20: (4.0, 1, 0.0)}


def test_chunk_merge_weighted_and_plain(spark):
    df = spark.createDataFrame([(1, 4.0, 1, "a"), (1, 2.0, 3, "b")], "movie_id bigint, mean double, count bigint, chunk string")
    r = st.merge_partial_stats(df).first()
    assert (r.avg_rating, r.avg_rating_unweighted, r.num_ratings, r.chunks) == (2.5, 3.0, 4, 2)


def test_trailing_smoothing_over_rows(spark):
    df = spark.createDataFrame([(1990, 90.0, 1.0), (1991, 100.0, 2.0), (1999, 110.0, 3.0)],
                               "year int, avg_runtime double, avg_cast_size double")
    assert [r.smooth_runtime for r in tr.smooth_trends(df).orderBy("year").collect()] == [90.0, 95.0, 100.0]


def test_rules_include_multi_item_consequents(spark):
    baskets = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["a", "b", "c"])], "movie_id bigint, items array<string>")
    rules = mn.association_rules(mn.frequent_sets(baskets, 0.05), 0.2).collect()
    assert len(rules) == 12 and all(r.confidence == 1 and r.lift == 1 for r in rules)


def test_global_rank_equals_window_order(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 1000)
    ranked = rk.global_rank(df, [F.col("k").desc(), F.col("id").asc()], "r", num_partitions=7)
    got = [r.id for r in ranked.orderBy("r").collect()]
    want = [r.id for r in df.orderBy(F.col("k").desc(), F.col("id").asc()).collect()]
    assert got == want
