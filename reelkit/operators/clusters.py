"""Cluster summaries and the 2-D map sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.operators.ranking import top_k_per_group


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Per cluster: size, mean rating, mean runtime and the most held genre (ties by name)."""
    base = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("avg_rating").alias("avg_rating"),
        F.avg("runtime").alias("avg_runtime"))
    genre_counts = (clustered.select("cluster", F.explode("genres").alias("genre"))
                    .groupBy("cluster", "genre").agg(F.count(F.lit(1)).alias("_n")))
    top = top_k_per_group(genre_counts, ["cluster"], [F.col("_n").desc(), F.col("genre").asc()], 1)
    return (base.join(top.select("cluster", F.col("genre").alias("top_genre")), "cluster", "left")
            .select(F.col("cluster").cast("int"), "size", "avg_rating", "avg_runtime", "top_genre"))


def cluster_examples(clustered: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` most rated titles of each cluster."""
    top = top_k_per_group(clustered, ["cluster"], [F.col("rating_count").desc(), F.col("movie_id").asc()], k)
    return top.select(F.col("cluster").cast("int"), F.col("rank").cast("int"), "movie_id", "title", "rating_count")


def head_tail_sample(counts: DataFrame, n: int = 3000, seed: int = 42) -> DataFrame:
    """The n/2 most rated movies plus n/2 of the rest chosen by a keyed hash.

    With at most n movies this keeps every movie: the head takes up to n/2
    and the tail takes all of the remainder.
    """
    half = n // 2
    head = (counts.orderBy(F.col("rating_count").desc(), F.col("movie_id").asc()).limit(half)
            .select("movie_id", "rating_count", F.lit("head").alias("part")))
    rest = counts.join(head.select("movie_id"), "movie_id", "left_anti")
    tail = (rest.withColumn("_h", F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("movie_id").cast("string"))))
            .orderBy("_h", "movie_id").limit(n - half)
            .select("movie_id", "rating_count", F.lit("tail").alias("part")))
    return head.unionByName(tail)
