"""Movie statistics that are kept up to date as ratings land, with corrected ratings taken back.

The table remembers which rating of a user counts. When a batch holds a newer
one, the old rating is subtracted and the new one added, so only movies that
the batch touches change, and no batch is ever read again. Sums are kept in
half stars, as whole numbers: no order of batches changes a digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions import half_star
from reelkit.sources.files import exists

CHANGES = "user_id bigint, movie_id bigint, halves bigint, ts bigint, loaded_at timestamp_ntz"
TOTALS = "movie_id bigint, count bigint, halves bigint"
VERSION = ("ts", "loaded_at", "halves")


class MovieStatsTable:
    """Count and sum of each movie's current ratings, in numbered versions under ``folder``.

    A merge writes the ratings that take effect, then the new totals. A
    version counts once its totals are complete, so a merge that was stopped
    is repeated without harm. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.version = spark, folder.rstrip("/"), 0
        while exists(spark, f"{self._path('totals', self.version + 1)}/_SUCCESS"):
            self.version += 1

    def _path(self, part: str, version: int) -> str:
        return f"{self.folder}/{part}/{version:06d}"

    def totals(self, version: int | None = None) -> DataFrame:
        """(movie_id, count, halves) of a version, by default the latest; version 0 is empty."""
        version = self.version if version is None else version
        if version == 0:
            return self.spark.createDataFrame([], TOTALS)
        return self.spark.read.schema(TOTALS).parquet(self._path("totals", version))

    def _counted(self) -> DataFrame:
        """All ratings that have taken effect so far; of several by a user for a movie the latest counts."""
        if self.version == 0:
            return self.spark.createDataFrame([], CHANGES)
        return self.spark.read.schema(CHANGES).parquet(*(self._path("changes", v + 1) for v in range(self.version)))

    def merge(self, ratings: DataFrame) -> int:
        """Merge landed ratings rows and return the new version.

        Valid rows have a movie, a time and a half-star rating. A user's rating of
        a movie is the one with the greatest (ts, loaded_at, rating); repeated,
        older or invalid rows change nothing.
        """
        valid = ratings.where(F.col("movie_id").isNotNull() & F.col("ts").isNotNull() & half_star("rating"))
        landed = valid.select("user_id", "movie_id", (F.col("rating") * 2).cast("bigint").alias("halves"), "ts", "loaded_at")
        both = (self._counted().withColumn("_old", F.struct(*VERSION)).unionByName(landed.withColumn("_old", F.lit(None)), True)
                .groupBy("user_id", "movie_id").agg(F.max("_old").alias("_old"), F.max(F.struct(*VERSION)).alias("_new")))
        version = self.version + 1
        changes, totals = self._path("changes", version), self._path("totals", version)
        (both.where(F.col("_old").isNull() | (F.col("_new") > F.col("_old")))
         .select("user_id", "movie_id", "_new.halves", "_new.ts", "_new.loaded_at",
                 (F.col("_new.halves") - F.coalesce("_old.halves", F.lit(0))).alias("halves_more"),
                 F.col("_old").isNull().cast("bigint").alias("count_more")).write.mode("overwrite").parquet(changes))
        deltas = self.spark.read.parquet(changes).select(
            "movie_id", F.col("count_more").alias("count"), F.col("halves_more").alias("halves"))
        (self.totals().unionByName(deltas).groupBy("movie_id").agg(F.sum("count").alias("count"), F.sum("halves").alias("halves"))
         .write.mode("overwrite").parquet(totals))
        self.version = version
        return version

    def moved(self, before: int, after: int | None = None) -> DataFrame:
        """Movies whose count or sum differs between two versions: (movie_id, old_count, old_avg, new_count, new_avg)."""
        old = self.totals(before).select("movie_id", F.col("count").alias("old_count"), F.col("halves").alias("_old"))
        new = self.totals(after).select("movie_id", F.col("count").alias("new_count"), F.col("halves").alias("_new"))
        return (new.join(old, "movie_id", "left")
                .where(F.col("old_count").isNull() | (F.col("old_count") != F.col("new_count")) | (F.col("_old") != F.col("_new")))
                .select("movie_id", F.coalesce("old_count", F.lit(0)).cast("bigint").alias("old_count"),
                        (F.col("_old") / 2 / F.col("old_count")).alias("old_avg"), "new_count",
                        (F.col("_new") / 2 / F.col("new_count")).alias("new_avg")))
