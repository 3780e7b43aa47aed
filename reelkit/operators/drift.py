"""How far the values of features drift apart between two tables.

Both tables are reduced to counts per feature and value. One running sum over
all of them then gives every feature's two cumulative distributions at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.functions import cast_list, runtime_number, title_year
from reelkit.operators.features import clean_request_cast, strip_genre_prefix
from reelkit.operators.ranking import running_sums

NUMERIC = ("year", "runtime", "cast_size")


def _names(genres: Column) -> Column:
    return F.array_distinct(F.filter(genres, lambda g: g.isNotNull() & (F.trim(g) != "")))


def catalog_features(enriched: DataFrame) -> DataFrame:
    """Year, runtime, cast size and genre names of enriched movies; unknown numbers stay null."""
    return enriched.select(title_year("title").alias("year"), runtime_number("runtime").alias("runtime"),
                           F.size(cast_list("cast")).alias("cast_size"), _names(F.split("genres", r"\|")).alias("genres"))


def request_features(requests: DataFrame) -> DataFrame:
    """The same features of score requests; an explicit cast size beats the length of the cast."""
    return requests.select("year", "runtime", F.coalesce("cast_size", F.size(clean_request_cast(F.col("cast")))).alias("cast_size"),
                           _names(strip_genre_prefix(F.col("genres"))).alias("genres"))


def _value_counts(rows: DataFrame, side: str) -> DataFrame:
    """(feature, value, <side>): how many rows have a value; a genre that is there has the value 1."""
    numbers = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC]
    flags = F.transform("genres", lambda g: F.struct(F.concat(F.lit("genre:"), g).alias("feature"), F.lit(1.0).alias("value")))
    return (rows.select(F.inline(F.concat(F.array(*numbers), flags))).where(F.col("value").isNotNull())
            .groupBy("feature", "value").agg(F.count(F.lit(1)).alias(side)))


def feature_drift(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per feature: both means and missing shares, and the greatest distance of the cumulative distributions.

    Genres are 0 or 1 and never missing. Where a side has no value, means and
    distance are null; where it has no rows, its missing share is null too.
    """
    sides = {"catalog": catalog.count(), "request": requests.count()}
    a, b = (_value_counts(df, side) for df, side in ((catalog, "catalog"), (requests, "request")))
    ones = a.join(b, ["feature", "value"], "full").na.fill(0, list(sides))
    zeros = ones.where(F.startswith("feature", F.lit("genre:"))).select(
        "feature", F.lit(0.0).alias("value"), *((F.lit(n) - F.col(side)).alias(side) for side, n in sides.items()))
    order = [F.asc("feature"), F.asc("value")]
    summed = running_sums(ones.unionByName(zeros), order, list(sides))
    features = summed.groupBy("feature").agg(
        *(F.sum(side).alias(f"_{side}") for side in sides),
        *(F.min(F.col(f"{side}_cum") - F.col(side)).alias(f"_{side}_before") for side in sides),
        *(F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)).alias(f"{side}_mean") for side in sides))
    shares = [F.try_divide(F.col(f"{side}_cum") - F.col(f"_{side}_before"), F.col(f"_{side}")) for side in sides]
    distances = summed.join(features, "feature").groupBy("feature").agg(F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    all_features = features.sparkSession.createDataFrame([(c,) for c in NUMERIC], "feature string")
    found = all_features.join(features, "feature", "full").join(distances, "feature", "left")
    missing = [F.try_divide(F.lit(n) - F.coalesce(f"_{side}", F.lit(0)), F.lit(n)).alias(f"{side}_missing") for side, n in sides.items()]
    return found.select("feature", "catalog_mean", "request_mean", *missing, "distance")
