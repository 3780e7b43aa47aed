"""Catalog enrichment that follows provider documents as they land.

Every micro-batch writes partitions of its own, which a replay overwrites:

- ``quarantine``: documents that cannot be used, with the reason.
- ``provider``: the latest usable document of each provider id in the batch.
- ``changes``: for each pending movie that the batch may concern, its best
  match among all documents so far, or none.

A document concerns the movies of the title that it has and of those that its
earlier versions had, so a corrected title also withdraws the old match. The
enriched table is each movie's newest change. It depends on the set of
documents alone: not on their order, their split into batches, repeated
delivery or stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions import clean_title
from reelkit.operators.enrich import ENRICHED_COLUMNS, match_provider
from reelkit.sources.provider import flatten_provider, latest_documents, quarantined_documents
from reelkit.sources.tables import PROVIDER_DOCS
from reelkit.streaming.feed import landed_files, run_available

COLUMNS = [*ENRICHED_COLUMNS, "provider_id", "fetched_at"]


def latest_versions(provider: DataFrame) -> DataFrame:
    """The newest of the flattened rows of each provider id (ties: highest doc_id)."""
    others = [c for c in provider.columns if c not in ("provider_id", "fetched_at", "doc_id")]
    newest = F.max(F.struct("fetched_at", "doc_id", *others)).alias("newest")
    return provider.groupBy("provider_id").agg(newest).select("provider_id", "newest.*")


def changed_matches(pending: DataFrame, provider: DataFrame, changed: DataFrame) -> DataFrame:
    """Pending movies that the ``changed`` provider ids may concern, each with its best match or nulls.

    ``provider`` holds all versions of all provider rows, the changed ones included.
    """
    title = F.lower(F.trim("title")).alias("_key")
    touched = provider.join(changed, "provider_id", "left_semi").select(title).distinct()
    movies = (pending.withColumn("_key", F.lower(F.trim(clean_title("title"))))
              .join(touched, "_key", "left_semi").drop("_key"))
    rivals = provider.select("provider_id", title).join(touched, "_key", "left_semi").select("provider_id").distinct()
    current = latest_versions(provider.join(rivals, "provider_id", "left_semi"))
    matched = (match_provider(movies, current).drop("title", "genres")
               .join(current.select("provider_id", "fetched_at"), "provider_id"))
    return movies.join(matched, "movie_id", "left").select(*COLUMNS)


def enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    """The enriched table as it stands: one row per pending movie that has a match."""
    changes = spark.read.parquet(f"{out_dir}/changes")
    newest = F.max_by(F.struct(*COLUMNS[1:]), "batch").alias("newest")
    return (changes.groupBy("movie_id").agg(newest).select("movie_id", "newest.*")
            .where(F.col("provider_id").isNotNull()))


def enrich(spark: SparkSession, source: str, movies: DataFrame, already_enriched: DataFrame, out_dir: str,
           files_per_trigger: int | None = None) -> DataFrame:
    """Bring the tables of ``out_dir`` up to date with the landed documents; return the enriched table.

    Pending are the ``movies`` that ``already_enriched`` lacks; both stay the same between runs.
    """
    done = already_enriched.select("movie_id").where(F.col("movie_id").isNotNull())
    pending = movies.join(done, "movie_id", "left_anti").select("movie_id", "title", "genres")

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        quarantined_documents(batch).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        flatten_provider(latest_documents(batch)).write.mode("overwrite").parquet(f"{out_dir}/provider/batch={batch_id}")
        provider = session.read.parquet(f"{out_dir}/provider")
        changed = provider.where(F.col("batch") == batch_id).select("provider_id")
        changed_matches(pending, provider.drop("batch"), changed).write.mode("overwrite").parquet(
            f"{out_dir}/changes/batch={batch_id}")

    stream = landed_files(spark, source, PROVIDER_DOCS, files_per_trigger)
    run_available(stream.writeStream.foreachBatch(process), f"{out_dir}/_ckpt/documents")
    return enriched(spark, out_dir)
