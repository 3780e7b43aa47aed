"""Hit/flop labels: per-side movie stats, median thresholds and balance.

A movie is a hit when both its average rating and its rating count reach the
training-side medians. The test side reuses the training thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.functions import in_rating_range


def side_stats(split: DataFrame) -> DataFrame:
    """Movie stats per (split, movie_id) over valid ratings of each side."""
    rows = split.where(F.col("movie_id").isNotNull() & in_rating_range("rating"))
    return rows.groupBy("split", "movie_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("rating_count"),
        F.coalesce(F.stddev_samp("rating"), F.lit(0.0)).alias("rating_std"),
    )


def hit_thresholds(train_stats: DataFrame) -> DataFrame:
    """Exact interpolated medians of average rating and count (one row).

    The exact median holds one value per movie in the aggregate, which is
    bounded by the catalog size, not by the number of ratings.
    """
    return train_stats.agg(
        F.median("avg_rating").cast("double").alias("rating_threshold"),
        F.median("rating_count").cast("double").alias("count_threshold"),
    )


def approx_hit_thresholds(train_stats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Medians by a quantile sketch: rank error at most 1/accuracy of the movie count."""
    return train_stats.agg(
        F.percentile_approx("avg_rating", 0.5, accuracy).cast("double").alias("rating_threshold"),
        F.percentile_approx(F.col("rating_count").cast("double"), 0.5, accuracy).alias("count_threshold"),
    )


def label_hits(stats: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``hit`` = 1 iff avg_rating and rating_count reach the thresholds."""
    hit = ((F.col("avg_rating") >= F.col("rating_threshold"))
           & (F.col("rating_count") >= F.col("count_threshold"))).cast("int")
    return (stats.crossJoin(F.broadcast(thresholds)).withColumn("hit", hit)
            .drop("rating_threshold", "count_threshold"))


def label_balance(labeled: DataFrame) -> DataFrame:
    """Count and share of hits and flops per split side."""
    counts = labeled.groupBy("split", "hit").agg(F.count(F.lit(1)).alias("movies"))
    total = F.sum("movies").over(Window.partitionBy("split"))
    return counts.withColumn("share", F.col("movies") / total)
