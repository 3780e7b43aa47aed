"""Genre co-occurrence mining: frequent genre sets and association rules.

Frequent sets come from Spark ML's parallel FP-growth. Rules are derived
from the frequent sets directly, so that every split of a set into
antecedent and consequent is produced, multi-item consequents included.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions import pipe_list


def genre_baskets(movies: DataFrame) -> DataFrame:
    """One basket per catalog row: its distinct genre tokens."""
    return movies.select("movie_id", F.array_distinct(pipe_list("genres")).alias("items"))


def frequent_sets(baskets: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Every non-empty item set with support >= ``min_support``; items sorted.

    FP-growth runs with a slightly lower support so that a set exactly at the
    threshold is never lost to floating-point rounding of the minimum count;
    the exact test is applied afterwards.
    """
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, size int, support double")
    model = FPGrowth(itemsCol="items", minSupport=max(min_support * (1 - 1e-9), 0.0)).fit(
        baskets.where(F.size("items") > 0))
    sets = model.freqItemsets
    return (sets.select(F.array_sort("items").alias("items"), F.size("items").alias("size"),
                        (F.col("freq") / F.lit(float(n))).alias("support"))
            .where(F.col("freq") >= F.lit(min_support) * F.lit(n)))


def association_rules(sets: DataFrame, min_confidence: float = 0.2) -> DataFrame:
    """All rules A -> C from frequent sets (A, C non-empty, disjoint, A u C frequent)."""
    big = sets.where(F.col("size") >= 2)
    masks = big.select("items", "support",
                       F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.col("size")).cast("int") - 2)).alias("_mask"))

    def bit(i):
        return F.when(F.col("_mask").bitwiseAND(F.pow(F.lit(2), i).cast("int")) != 0, 1).otherwise(0)

    splits = masks.select(
        F.filter("items", lambda x, i: bit(i) == 1).alias("antecedents"),
        F.filter("items", lambda x, i: bit(i) == 0).alias("consequents"),
        "support")
    lookup = sets.select("items", F.col("support").alias("_s"))
    rules = (splits
             .join(lookup.withColumnRenamed("items", "antecedents").withColumnRenamed("_s", "_sa"), "antecedents")
             .join(lookup.withColumnRenamed("items", "consequents").withColumnRenamed("_s", "_sc"), "consequents"))
    return (rules.select("antecedents", "consequents", "support",
                         (F.col("support") / F.col("_sa")).alias("confidence"), "_sc")
            .withColumn("lift", F.col("confidence") / F.col("_sc"))
            .where(F.col("confidence") >= min_confidence)
            .select("antecedents", "consequents", "support", "confidence", "lift"))


def top_rules(rules: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` rules with the highest lift (ties: confidence, then the item texts)."""
    return rules.orderBy(F.col("lift").desc(), F.col("confidence").desc(),
                         F.array_join("antecedents", "|").asc(),
                         F.array_join("consequents", "|").asc()).limit(k)
