"""Catalog cleaning and enrichment: titles, lists, defaults, medians, genres.

Each function maps DataFrames to a DataFrame and keeps the work on the
executors. The catalog is bounded (tens of thousands of titles), but none of
these operators relies on that: joins are equi-joins on ``movie_id`` and
column statistics are single-row aggregates joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Column
from pyspark.sql import functions as F

from reelkit.functions import cast_list, clean_title, half_star, pipe_list, runtime_number, title_year
from reelkit.operators.ranking import global_rank

# Defaults of the reference pipelines for missing values.
DEFAULT_RUNTIME = 95.0
UNENRICHED_RUNTIME = 90.0
NO_GENRES = "(no genres listed)"


def parse_title(movies: DataFrame) -> DataFrame:
    """Release year and clean title of each catalog row."""
    return movies.select(
        "movie_id",
        title_year("title").alias("year"),
        clean_title("title").alias("clean_title"),
    )


def with_title_parts(movies: DataFrame) -> DataFrame:
    """The catalog with ``year`` and ``clean_title`` added."""
    return movies.withColumn("year", title_year("title")).withColumn("clean_title", clean_title("title"))


def enriched_latest(enriched: DataFrame, with_copies: bool = False) -> DataFrame:
    """One enriched row per movie: the greatest (cast, runtime, tmdb_genres), NULL lowest.

    A struct maximum in one hash aggregate, so the choice is partial-aggregated
    on the map side and needs no sort.
    """
    best = F.max(F.struct("cast", "runtime", "tmdb_genres", "title", "genres")).alias("_best")
    aggs = [best] + ([F.count(F.lit(1)).alias("copies")] if with_copies else [])
    out = enriched.groupBy("movie_id").agg(*aggs)
    cols = ["movie_id"] + [F.col(f"_best.{c}").alias(c)
                           for c in ("title", "genres", "runtime", "cast", "tmdb_genres")]
    if with_copies:
        cols.append("copies")
    return out.select(*cols)


def parse_lists(enriched: DataFrame) -> DataFrame:
    """Cast and genre text of enriched rows as clean lists, with cast size and joined text."""
    return (enriched
            .withColumn("_cast", cast_list("cast"))
            .select(
                "movie_id",
                F.col("_cast").alias("cast"),
                F.size("_cast").alias("cast_size"),
                pipe_list("genres").alias("genres"),
                pipe_list("tmdb_genres").alias("provider_genres"),
                F.array_join("_cast", "|").alias("cast_text"),
            ))


def fill_defaults(frame: DataFrame, runtime_default: float = DEFAULT_RUNTIME,
                  avg_default: float = 0.0) -> DataFrame:
    """Reference fills: junk runtime -> 95 (a real 0 stays), missing stats -> 0."""
    return (frame
            .withColumn("runtime", F.coalesce(runtime_number("runtime"), F.lit(runtime_default)))
            .withColumn("avg_rating", F.coalesce("avg_rating", F.lit(float(avg_default))))
            .withColumn("rating_count", F.coalesce("rating_count", F.lit(0).cast("bigint")))
            .withColumn("rating_std", F.coalesce("rating_std", F.lit(0.0))))


def column_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row of exact, interpolated medians of ``cols`` (NULLs skipped)."""
    return df.agg(*[F.median(c).cast("double").alias(f"{c}_median") for c in cols])


def fill_with(df: DataFrame, one_row: DataFrame, pairs: dict[str, str]) -> DataFrame:
    """Fill NULLs of ``df`` columns from a one-row statistics table (broadcast)."""
    joined = df.crossJoin(F.broadcast(one_row))
    for target, source in pairs.items():
        joined = joined.withColumn(target, F.coalesce(F.col(target).cast("double"), F.col(source)))
    return joined.drop(*set(pairs.values()))


def merged_genre_sets(movies: DataFrame, enriched_one: DataFrame) -> DataFrame:
    """Sorted set union of catalog and provider genres per catalog movie."""
    prov = enriched_one.select("movie_id", pipe_list("tmdb_genres").alias("_pg"))
    return (movies.select("movie_id", pipe_list("genres").alias("_cg"))
            .join(prov, "movie_id", "left")
            .select("movie_id", merge_genre_arrays(F.col("_cg"), F.col("_pg")).alias("genres")))


def merge_genre_arrays(catalog: Column, provider: Column) -> Column:
    """Sorted distinct union of two genre arrays; NULL counts as empty."""
    empty = F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.array_union(F.coalesce(catalog, empty),
                                                       F.coalesce(provider, empty))))


def impute_median(movies: DataFrame, enriched: DataFrame) -> DataFrame:
    """Year and runtime filled with exact column medians, one row per catalog movie."""
    years = movies.select("movie_id", title_year("title").alias("year"))
    runtimes = enriched_latest(enriched).select("movie_id", runtime_number("runtime").alias("runtime"))
    meds = years.agg(F.median("year").cast("double").alias("year_median")).crossJoin(
        runtimes.agg(F.median("runtime").cast("double").alias("runtime_median")))
    out = years.join(runtimes, "movie_id", "left")
    out = fill_with(out, meds, {"year": "year_median", "runtime": "runtime_median"})
    return out.select("movie_id", F.col("year").alias("year_filled"),
                      F.col("runtime").alias("runtime_filled"))


def filter_era(movies: DataFrame, lo: int = 1920, hi: int = 2025) -> DataFrame:
    """Catalog rows with a known year in [lo, hi]."""
    return (movies.withColumn("year", title_year("title"))
            .where(F.col("year").between(lo, hi))
            .select("movie_id", "title", "year"))


def log_popularity(movies: DataFrame, stats: DataFrame) -> DataFrame:
    """``ln(1 + rating_count)`` of every catalog movie (0 ratings if unrated)."""
    return (movies.select("movie_id")
            .join(stats.select("movie_id", "rating_count"), "movie_id", "left")
            .withColumn("rating_count", F.coalesce("rating_count", F.lit(0).cast("bigint")))
            .withColumn("log_count", F.log1p(F.col("rating_count").cast("double"))))


def hybrid_catalog(movies: DataFrame, stats: DataFrame, enriched: DataFrame,
                   avg_default: float = 0.0) -> DataFrame:
    """Catalog left-joined to rating stats and enrichment, with fills and merged genres.

    ``is_enriched`` comes from the join match, before any fill.
    """
    one = enriched_latest(enriched)
    enr = one.select(
        "movie_id",
        runtime_number("runtime").alias("runtime"),
        F.size(cast_list("cast")).alias("cast_size"),
        pipe_list("tmdb_genres").alias("_pg"),
        F.lit(True).alias("_matched"),
    )
    base = movies.select("movie_id", title_year("title").alias("year"), pipe_list("genres").alias("_cg"))
    meds = (base.agg(F.median("year").cast("double").alias("year_median"))
            .crossJoin(enr.agg(F.median("runtime").cast("double").alias("runtime_median"))))
    out = (base
           .join(stats.select("movie_id", "avg_rating", "rating_count"), "movie_id", "left")
           .join(enr, "movie_id", "left"))
    out = fill_with(out, meds, {"year": "year_median", "runtime": "runtime_median"})
    return out.select(
        "movie_id",
        F.col("year").alias("year_filled"),
        F.coalesce("avg_rating", F.lit(float(avg_default))).alias("avg_rating"),
        F.coalesce("rating_count", F.lit(0).cast("bigint")).alias("rating_count"),
        "runtime",
        F.coalesce("cast_size", F.lit(0)).alias("cast_size"),
        merge_genre_arrays(F.col("_cg"), F.col("_pg")).alias("genres"),
        F.coalesce("_matched", F.lit(False)).alias("is_enriched"),
    )


def pending_enrichment(movies: DataFrame, ratings: DataFrame, enriched: DataFrame) -> DataFrame:
    """Catalog movies not yet enriched, most rated first (all ratings rows count)."""
    popularity = (ratings.where(F.col("movie_id").isNotNull())
                  .groupBy("movie_id").agg(F.count(F.lit(1)).alias("popularity")))
    pending = movies.join(enriched.select("movie_id").where(F.col("movie_id").isNotNull()),
                          "movie_id", "left_anti")
    out = (pending.join(popularity, "movie_id", "left")
           .withColumn("popularity", F.coalesce("popularity", F.lit(0).cast("bigint")))
           .select("movie_id", "title", "popularity"))
    return global_rank(out, [F.col("popularity").desc(), F.col("movie_id").asc()], "priority_rank")


def quality_report(movies: DataFrame, ratings: DataFrame, enriched: DataFrame) -> DataFrame:
    """Counts of the catalog and ratings defects the jobs handle, one row per check."""
    m = movies.agg(
        F.count_if(title_year("title").isNull()).alias("title_without_year"),
        F.count_if(F.col("genres") == NO_GENRES).alias("no_genres"),
    )
    catalog_ids = movies.select("movie_id", F.lit(True).alias("_known"))
    r = (ratings.join(catalog_ids, "movie_id", "left")
         .agg(
             F.count_if(F.col("movie_id").isNull()).alias("ratings_null_movie"),
             F.count_if(F.col("rating").isNull()).alias("ratings_null_rating"),
             F.count_if(F.col("rating").isNotNull() & ~half_star("rating")).alias("ratings_bad_rating"),
             F.count_if(F.col("ts").isNull()).alias("ratings_null_ts"),
             F.count_if(F.col("movie_id").isNotNull() & F.col("_known").isNull()).alias("ratings_unknown_movie"),
             F.count(F.lit(1)).alias("_rows"),
         ))
    distinct_rows = ratings.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    e = enriched.agg(
        (F.count(F.lit(1)) - F.count_distinct("movie_id")).alias("enriched_repeated_movie"),
        F.count_if((F.trim("runtime") != "") & runtime_number("runtime").isNull()).alias("enriched_bad_runtime"),
    )
    wide = (m.crossJoin(r).crossJoin(distinct_rows).crossJoin(e)
            .withColumn("ratings_repeated", F.col("_rows") - F.col("_distinct")))
    checks = ["title_without_year", "no_genres", "ratings_null_movie", "ratings_null_rating",
              "ratings_bad_rating", "ratings_null_ts", "ratings_unknown_movie", "ratings_repeated",
              "enriched_repeated_movie", "enriched_bad_runtime"]
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("count"))
                                  for c in checks]))
    return wide.select(stacked.alias("_c")).select("_c.check", "_c.count")
