"""Train/test splits by a keyed hash, their audit, and the serving lookup table.

A keyed md5 replaces a seeded shuffle: each row's side depends only on its
key, so the split is the same under any file order, partitioning or executor
loss, and needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions import half_star, keyed_unit_hash, title_year

SPLIT_SEED = 42
TEST_SHARE = 0.2
TRAIN_USER_SHARE = 0.8


def rating_problems(ratings: DataFrame) -> DataFrame:
    """Ratings with a ``reason`` column: NULL for valid rows, else why they are rejected."""
    reason = (F.when(F.col("movie_id").isNull(), "null_movie")
              .when(F.col("rating").isNull(), "null_rating")
              .when(~half_star("rating"), "bad_rating"))
    return ratings.withColumn("reason", reason)


def split_ratings(ratings: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Valid half-star ratings with ``split`` = 'train' or 'test' by a keyed hash.

    A (user, movie) pair always lands on one side, so re-ratings never leak
    across the split.
    """
    valid = ratings.where(F.col("movie_id").isNotNull() & half_star("rating"))
    h = keyed_unit_hash(F.lit(seed), F.col("user_id"), F.col("movie_id"))
    return valid.withColumn("split", F.when(h < test_share, "test").otherwise("train"))


def quarantined_ratings(ratings: DataFrame) -> DataFrame:
    """Rejected rating rows with their reason."""
    return rating_problems(ratings).where(F.col("reason").isNotNull())


def split_users(ratings: DataFrame, train_share: float = TRAIN_USER_SHARE,
                seed: int = SPLIT_SEED) -> DataFrame:
    """Every ratings row with its user's side; a user is wholly on one side."""
    h = keyed_unit_hash(F.lit(seed), F.col("user_id"))
    return ratings.select("user_id", "movie_id", "rating",
                          F.when(h < train_share, "train").otherwise("test").alias("split"))


def split_audit(split: DataFrame, movies: DataFrame) -> DataFrame:
    """One-row audit of a split: sizes, means, distinct users and movies, overlaps.

    Overlaps come from one aggregate per key with two flags, not from an
    intersect of the sides.
    """
    sides = split.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.avg(F.when(F.col("split") == "train", F.col("rating"))).alias("train_mean"),
        F.avg(F.when(F.col("split") == "test", F.col("rating"))).alias("test_mean"),
    )

    def presence(key: str, prefix: str) -> DataFrame:
        per_key = split.groupBy(key).agg(
            F.max((F.col("split") == "train").cast("int")).alias("_tr"),
            F.max((F.col("split") == "test").cast("int")).alias("_te"))
        return per_key.agg(
            F.sum("_tr").cast("bigint").alias(f"train_{prefix}"),
            F.sum("_te").cast("bigint").alias(f"test_{prefix}"),
            F.count_if((F.col("_tr") == 1) & (F.col("_te") == 1)).alias(f"_both_{prefix}"),
            F.count(F.lit(1)).alias(f"_all_{prefix}"))

    catalog = movies.agg(F.count(F.lit(1)).alias("_catalog"))
    out = sides.crossJoin(presence("user_id", "users")).crossJoin(presence("movie_id", "movies")).crossJoin(catalog)
    return out.select(
        "train_rows", "test_rows", "train_mean", "test_mean",
        F.abs(F.col("train_mean") - F.col("test_mean")).alias("mean_gap"),
        "train_users", "test_users", "train_movies", "test_movies",
        (F.col("_both_users") / F.col("_all_users")).alias("user_overlap"),
        (F.col("_both_movies") / F.col("_catalog")).alias("movie_overlap"),
    )


def lookup_table(side_stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Bag union of per-side movie summaries for serving, with a ``split`` column."""
    cat = movies.select("movie_id", "title", title_year("title").alias("year"), "genres")
    return (side_stats.join(cat, "movie_id")
            .select("split", "movie_id", "title", "avg_rating", "rating_count", "year", "genres"))
