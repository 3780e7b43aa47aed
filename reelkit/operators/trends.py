"""Yearly release trends and their trailing smoothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.functions import cast_list, runtime_number, title_year
from reelkit.operators.catalog import enriched_latest


def yearly_trends(movies: DataFrame, ratings: DataFrame, enriched: DataFrame,
                  lo: int = 1920, hi: int = 2025) -> DataFrame:
    """Per release year: ratings volume, mean runtime, mean cast size, movie count.

    Movies need a known year in [lo, hi] and an enriched row. Rating counts
    are aggregated per movie before the join, so the ratings table is reduced
    to one row per movie before it meets the catalog.
    """
    era = (movies.select("movie_id", title_year("title").alias("year"))
           .where(F.col("year").between(lo, hi)))
    one = enriched_latest(enriched).select(
        "movie_id", runtime_number("runtime").alias("runtime"), F.size(cast_list("cast")).alias("cast_size"))
    counts = (ratings.where(F.col("movie_id").isNotNull())
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n")))
    rows = era.join(one, "movie_id").join(counts, "movie_id", "left")
    return rows.groupBy("year").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_ratings"),
        F.avg("runtime").alias("avg_runtime"),
        F.avg("cast_size").alias("avg_cast_size"),
        F.count(F.lit(1)).alias("movie_count"))


def smooth_trends(trends: DataFrame, n: int = 5) -> DataFrame:
    """Trailing mean over this and up to ``n - 1`` preceding rows by year, NULLs skipped.

    The input has one row per release year (about a hundred rows), so the
    whole series fits one ordered window.
    """
    w = Window.orderBy("year").rowsBetween(-(n - 1), 0)
    return (trends.withColumn("smooth_runtime", F.avg("avg_runtime").over(w))
            .withColumn("smooth_cast_size", F.avg("avg_cast_size").over(w)))
