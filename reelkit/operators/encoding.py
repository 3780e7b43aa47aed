"""Target encoding of casts: actor scores, cast rating potential and diagnostics.

An actor's score is the mean training-side average rating of the enriched
movies crediting the actor; a movie's cast rating potential is the mean score
of its scored actors, or the training mean when none is scored. Everything
is an explode, an equi-join on the actor name and a grouped mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions import cast_list
from reelkit.operators.catalog import enriched_latest


def movie_casts(enriched: DataFrame) -> DataFrame:
    """Distinct cleaned cast names per enriched movie (one row per movie and name)."""
    one = enriched_latest(enriched)
    return one.select("movie_id", F.explode(F.array_distinct(cast_list("cast"))).alias("actor"))


def actor_scores(movie_avg: DataFrame, casts: DataFrame) -> DataFrame:
    """Per actor: mean of ``avg_rating`` over the distinct movies crediting them, and their count."""
    return (casts.join(movie_avg.select("movie_id", "avg_rating"), "movie_id")
            .groupBy("actor").agg(F.avg("avg_rating").alias("score"),
                                  F.count(F.lit(1)).alias("movies")))


def global_mean(movie_avg: DataFrame) -> DataFrame:
    """One row: the mean of ``avg_rating`` over movies (the fallback ``g``)."""
    return movie_avg.agg(F.avg("avg_rating").alias("g"))


def cast_rating_potential(movie_ids: DataFrame, casts: DataFrame, movie_avg: DataFrame,
                          leave_one_out: bool = False) -> DataFrame:
    """Mean score of each movie's scored actors, else the training mean.

    With ``leave_one_out`` the movie's own average is taken out of each of its
    actors' means first; an actor left without movies is unscored.
    """
    g = global_mean(movie_avg)
    sums = (casts.join(movie_avg.select("movie_id", "avg_rating"), "movie_id")
            .groupBy("actor").agg(F.sum("avg_rating").alias("_s"), F.count(F.lit(1)).alias("_n")))
    own = movie_avg.select("movie_id", F.col("avg_rating").alias("_own"))
    per = casts.join(sums, "actor").join(own, "movie_id", "left")
    if leave_one_out:
        has_own = F.col("_own").isNotNull()
        s = F.when(has_own, F.col("_s") - F.col("_own")).otherwise(F.col("_s"))
        n = F.when(has_own, F.col("_n") - 1).otherwise(F.col("_n"))
        per = per.withColumn("_score", F.when(n > 0, s / n))
    else:
        per = per.withColumn("_score", F.col("_s") / F.col("_n"))
    per_movie = (per.where(F.col("_score").isNotNull())
                 .groupBy("movie_id").agg(F.avg("_score").alias("_pot"),
                                          F.count(F.lit(1)).cast("int").alias("scored_actors")))
    return (movie_ids.select("movie_id").distinct()
            .join(per_movie, "movie_id", "left")
            .crossJoin(F.broadcast(g))
            .select("movie_id", F.coalesce("_pot", "g").alias("potential"),
                    F.coalesce("scored_actors", F.lit(0)).alias("scored_actors")))


def encoding_diagnostics(feature: DataFrame, split_avg: DataFrame, g: DataFrame) -> DataFrame:
    """Per split: n, mean, sample std, min, max, fallback share, coverage and correlation.

    ``feature`` has ``movie_id, potential, scored_actors``; ``split_avg`` has
    ``split, movie_id, avg_rating`` for the movies of each side.
    """
    rows = split_avg.join(feature, "movie_id").crossJoin(F.broadcast(g))
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("potential").alias("mean"),
        F.stddev_samp("potential").alias("std"),
        F.min("potential").alias("min"),
        F.max("potential").alias("max"),
        F.avg((F.col("potential") == F.col("g")).cast("double")).alias("fallback_share"),
        F.avg((F.col("scored_actors") > 0).cast("double")).alias("coverage"),
        F.corr("potential", "avg_rating").alias("corr"),
    )


def least_squares(train: DataFrame, test: DataFrame, features: list[str], target: str = "avg_rating") -> DataFrame:
    """Ordinary least squares with intercept on one or two features, fit and test error.

    The fit is solved from one row of covariances (normal equations), so the
    only work on the data is two aggregates.
    """
    if len(features) not in (1, 2):
        raise ValueError("one or two features")
    x1 = features[0]
    if len(features) == 1:
        fit = train.agg(
            F.try_divide(F.covar_pop(x1, target), F.var_pop(x1)).alias("b1"),
            F.lit(None).cast("double").alias("b2"),
            F.avg(x1).alias("_m1"), F.avg(target).alias("_my"))
        fit = fit.withColumn("b0", F.col("_my") - F.col("b1") * F.col("_m1"))
    else:
        x2 = features[1]
        m = train.agg(
            F.var_pop(x1).alias("_s11"), F.var_pop(x2).alias("_s22"), F.covar_pop(x1, x2).alias("_s12"),
            F.covar_pop(x1, target).alias("_s1y"), F.covar_pop(x2, target).alias("_s2y"),
            F.avg(x1).alias("_m1"), F.avg(x2).alias("_m2"), F.avg(target).alias("_my"))
        det = F.col("_s11") * F.col("_s22") - F.col("_s12") * F.col("_s12")
        fit = m.select(
            "_m1", "_m2", "_my",
            F.when(det != 0, (F.col("_s22") * F.col("_s1y") - F.col("_s12") * F.col("_s2y")) / det).alias("b1"),
            F.when(det != 0, (F.col("_s11") * F.col("_s2y") - F.col("_s12") * F.col("_s1y")) / det).alias("b2"))
        fit = fit.withColumn("b0", F.col("_my") - F.col("b1") * F.col("_m1") - F.col("b2") * F.col("_m2"))
    pred = F.col("b0") + F.col("b1") * F.col(x1)
    if len(features) == 2:
        pred = pred + F.col("b2") * F.col(features[1])
    scored = test.crossJoin(F.broadcast(fit.select("b0", "b1", "b2"))).withColumn("_res", pred - F.col(target))
    err = scored.agg(
        F.avg(F.col("_res") * F.col("_res")).alias("mse"),
        F.var_pop(target).alias("target_variance"),
        F.sum(F.col("_res") * F.col("_res")).alias("_sse"),
        (F.var_pop(target) * F.count(F.lit(1))).alias("_sst"))
    return fit.select("b0", "b1", "b2").crossJoin(err).select(
        F.col("b1").alias("coef_potential"), F.col("b2").alias("coef_year"), F.col("b0").alias("intercept"),
        "mse", F.when(F.col("_sst") != 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"), "target_variance")
