"""Rating statistics: per-movie aggregates, profiles, chunk merges, subsets.

All aggregates are hash aggregates with map-side partial aggregation, so a
blockbuster holding a tenth of the ratings adds one partial row per map task,
not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions import in_rating_range
from reelkit.operators.ranking import dense_index


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with a movie and a rating between 0.5 and 5.0; repeats kept."""
    return ratings.where(F.col("movie_id").isNotNull() & in_rating_range("rating"))


def movie_stats(ratings: DataFrame, validate: bool = True) -> DataFrame:
    """Mean, count and sample std of ratings per movie; std 0 for one rating."""
    rows = valid_ratings(ratings) if validate else ratings
    return rows.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("rating_count"),
        F.coalesce(F.stddev_samp("rating"), F.lit(0.0)).alias("rating_std"),
    )


def attach_stats(movies: DataFrame, stats: DataFrame, how: str = "left") -> DataFrame:
    """Catalog joined to stats on ``movie_id``; ``left`` fills missing stats with 0."""
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    out = movies.select("movie_id", "title").join(
        stats.select("movie_id", "avg_rating", "rating_count", "rating_std"), "movie_id", how)
    if how == "left":
        out = (out.withColumn("avg_rating", F.coalesce("avg_rating", F.lit(0.0)))
               .withColumn("rating_count", F.coalesce("rating_count", F.lit(0).cast("bigint")))
               .withColumn("rating_std", F.coalesce("rating_std", F.lit(0.0))))
    return out


def rating_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Valid rating count of every catalog movie, 0 if unrated."""
    counts = valid_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    return (movies.select("movie_id", "title").join(counts, "movie_id", "left")
            .withColumn("rating_count", F.coalesce("rating_count", F.lit(0).cast("bigint"))))


def dataset_profile(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row: catalog and ratings sizes, distinct users, densities, rating range."""
    r = ratings.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    m = movies.agg(F.count(F.lit(1)).alias("movies"))
    return (m.crossJoin(r).select(
        "movies", "ratings", "users",
        (F.col("ratings") / F.col("movies")).alias("ratings_per_movie"),
        (F.col("ratings") / F.col("users")).alias("ratings_per_user"),
        "min_rating", "max_rating"))


def merge_partial_stats(chunks: DataFrame) -> DataFrame:
    """Merge per-chunk (mean, count) rows into one weighted mean and count per movie.

    ``avg_rating_unweighted`` is the plain mean of chunk means, kept for
    comparison with pipelines that averaged chunks without weights.
    """
    usable = F.col("mean").isNotNull() & (F.col("count") > 0)
    return chunks.groupBy("movie_id").agg(
        (F.sum(F.when(usable, F.col("mean") * F.col("count")))
         / F.sum(F.when(usable, F.col("count")))).alias("avg_rating"),
        F.avg("mean").alias("avg_rating_unweighted"),
        F.sum("count").cast("bigint").alias("num_ratings"),
        F.count_distinct("chunk").alias("chunks"),
    )


def popular_movies(ratings: DataFrame, n: int) -> DataFrame:
    """The ``n`` movie ids with the most rows, ties by lower id (a top-k report)."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("movie_id").asc()).limit(n).select("movie_id")


def popular_subset(ratings: DataFrame, n: int = 10000) -> DataFrame:
    """Every rating row of the ``n`` most rated movies, repeats kept.

    The popular set has at most ``n`` rows, so it is broadcast into a
    semi-join and the ratings are never shuffled.
    """
    rows = ratings.where(F.col("movie_id").isNotNull())
    keep = popular_movies(rows, n)
    return (rows.join(F.broadcast(keep), "movie_id", "left_semi")
            .select("user_id", "movie_id", "rating", "ts"))


def interaction_matrix(ratings: DataFrame) -> DataFrame:
    """(movie, user) cells with summed ratings and dense 0-based indices in id order."""
    cells = (ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
             .groupBy("movie_id", "user_id").agg(F.sum("rating").alias("rating")))
    movie_idx = dense_index(cells, "movie_id", "movie_index")
    user_idx = dense_index(cells, "user_id", "user_index")
    return (cells.join(movie_idx, "movie_id").join(user_idx, "user_id")
            .select("movie_id", "user_id", "rating", "movie_index", "user_index"))


def lite_interactions(ratings: DataFrame, n: int = 10000) -> DataFrame:
    """Interaction table restricted to the ``n`` most rated movies, re-indexed."""
    rows = ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    keep = popular_movies(rows, n)
    subset = rows.join(F.broadcast(keep), "movie_id", "left_semi")
    out = interaction_matrix(subset)
    return out.select("movie_id", "user_id", "rating",
                      F.col("movie_index").cast("int"), F.col("user_index").cast("int"))
