"""Feature encoding: vocabularies, genre and star flags, request encoding, scalers.

Features are kept in long form ``(id, feature, value)`` or as sparse vectors;
wide frames with one column per actor are never built. Vocabularies are small
tables (a capped top-n of actors, the genre names) that are broadcast into
the joins that use them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.functions import cast_list, pipe_list, runtime_number, title_year
from reelkit.operators.catalog import enriched_latest, merged_genre_sets

STAR_VOCAB_CLASSIFIER = 500
STAR_VOCAB_REGRESSOR = 1000
GENRE_PREFIX = "genre_"
DEFAULT_YEAR = 2000
DEFAULT_RUNTIME = 95.0


def genre_vocabulary(movies: DataFrame) -> DataFrame:
    """Distinct catalog genre tokens, sorted, with 0-based ``genre_index``."""
    tokens = movies.select(F.explode(pipe_list("genres")).alias("genre")).distinct()
    w = Window.orderBy("genre")
    # The vocabulary is the set of genre names: a few dozen rows.
    return tokens.withColumn("genre_index", (F.row_number().over(w) - 1).cast("int"))


def encode_genres(movies: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """Long-form one-hot genres: one row per (movie, distinct genre) with value 1."""
    vocab = vocab if vocab is not None else genre_vocabulary(movies)
    pairs = movies.select("movie_id", F.explode(F.array_distinct(pipe_list("genres"))).alias("genre"))
    return (pairs.join(F.broadcast(vocab), "genre")
            .select("movie_id", "genre", "genre_index", F.lit(1).alias("value")))


def top_actors(enriched: DataFrame, n: int = STAR_VOCAB_CLASSIFIER) -> DataFrame:
    """The ``n`` actors credited in most enriched movies, ties by name, ranked 1..n."""
    one = enriched_latest(enriched)
    credits = (one.select("movie_id", F.explode(F.array_distinct(cast_list("cast"))).alias("actor"))
               .groupBy("actor").agg(F.count(F.lit(1)).alias("credits")))
    top = credits.orderBy(F.col("credits").desc(), F.col("actor").asc()).limit(n)
    # At most n rows remain, so numbering them in one window is bounded.
    w = Window.orderBy(F.col("credits").desc(), F.col("actor").asc())
    return top.select(F.row_number().over(w).alias("rank"), "actor", "credits")


def encode_stars(enriched: DataFrame, vocab: DataFrame) -> DataFrame:
    """Long-form star flags: (movie, vocabulary actor) pairs with value 1."""
    one = enriched_latest(enriched)
    pairs = one.select("movie_id", F.explode(F.array_distinct(cast_list("cast"))).alias("actor"))
    stars = vocab.select("actor", (F.col("rank") - 1).cast("int").alias("star_index"))
    return (pairs.join(F.broadcast(stars), "actor")
            .select("movie_id", "actor", "star_index", F.lit(1).alias("value")))


def genre_counts(movies: DataFrame, enriched: DataFrame) -> DataFrame:
    """Number of catalog movies holding each merged genre."""
    merged = merged_genre_sets(movies, enriched_latest(enriched))
    return (merged.select(F.explode("genres").alias("genre"))
            .groupBy("genre").agg(F.count(F.lit(1)).alias("movies")))


def top_genres(movies: DataFrame, enriched: DataFrame, n: int = 20, min_count: int = 100) -> DataFrame:
    """The ``n`` most common merged genres held by at least ``min_count`` movies."""
    counts = genre_counts(movies, enriched).where(F.col("movies") >= min_count)
    top = counts.orderBy(F.col("movies").desc(), F.col("genre").asc()).limit(n)
    w = Window.orderBy(F.col("movies").desc(), F.col("genre").asc())
    return top.select(F.row_number().over(w).alias("rank"), "genre", "movies")


def clean_request_cast(cast: Column) -> Column:
    """Request cast names trimmed, blanks dropped."""
    empty = F.array().cast("array<string>")
    return F.filter(F.transform(F.coalesce(cast, empty), lambda x: F.trim(x)),
                    lambda x: x.isNotNull() & (x != ""))


def strip_genre_prefix(genres: Column) -> Column:
    """Request genres with an optional 'genre_' prefix removed."""
    empty = F.array().cast("array<string>")
    return F.transform(F.coalesce(genres, empty),
                       lambda g: F.when(g.startswith(GENRE_PREFIX), F.substring(g, len(GENRE_PREFIX) + 1, 1 << 20))
                       .otherwise(g))


NUMERIC_FEATURES = ["avg_rating", "year", "runtime", "cast_size"]


def request_columns(requests: DataFrame, id_col: str = "request_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Requests reduced to the encoder's inputs: numbers with defaults and name tokens.

    ``requests`` has ``year``, ``runtime``, ``avg_rating``, ``genres`` and
    ``cast`` arrays and an optional explicit ``cast_size``. Defaults: year
    2000, runtime 95, rating 0; cast size is the explicit value if given, else
    the cleaned cast length. Genre tokens are 'genre:<name>' with an optional
    'genre_' prefix removed; star tokens are 'star:<trimmed name>'. Tokens not
    in the vocabulary are dropped later, by the vocabulary join or vectorizer.
    """
    cast = clean_request_cast(F.col("cast"))
    explicit = F.col("cast_size") if "cast_size" in requests.columns else F.lit(None).cast("int")
    genre_tokens = F.transform(F.array_distinct(strip_genre_prefix(F.col("genres"))),
                               lambda g: F.concat(F.lit("genre:"), g))
    star_tokens = F.transform(F.array_distinct(cast), lambda a: F.concat(F.lit("star:"), a))
    return requests.select(
        F.col(id_col), *keep,
        F.coalesce(F.col("avg_rating").cast("double"), F.lit(0.0)).alias("avg_rating"),
        F.coalesce(F.col("year").cast("double"), F.lit(float(DEFAULT_YEAR))).alias("year"),
        F.coalesce(F.col("runtime").cast("double"), F.lit(DEFAULT_RUNTIME)).alias("runtime"),
        F.coalesce(explicit, F.size(cast)).cast("double").alias("cast_size"),
        F.concat(genre_tokens, star_tokens).alias("tokens"),
    )


def token_vocabulary(genre_vocab: DataFrame, star_vocab: DataFrame) -> DataFrame:
    """Token vocabulary of the flags: genres in name order, then stars in rank order."""
    g = genre_vocab.select(F.concat(F.lit("genre:"), "genre").alias("token"),
                           F.lit(0).alias("_part"), F.col("genre").alias("_o1"), F.lit(0).alias("_o2"))
    order = F.col("rank") if "rank" in star_vocab.columns else F.lit(0)
    s = star_vocab.select(F.concat(F.lit("star:"), "actor").alias("token"),
                          F.lit(1).alias("_part"), F.col("actor").alias("_o1"), order.alias("_o2"))
    return g.unionByName(s)


def encode_requests(requests: DataFrame, genre_vocab: DataFrame, star_vocab: DataFrame,
                    id_col: str = "request_id") -> DataFrame:
    """Long-form features of requests: the same encoder as the model vectors.

    Only non-zero features are emitted; unknown genres and actors are ignored.
    """
    base = request_columns(requests, id_col)
    numeric = base.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
        for c in ("year", "runtime", "avg_rating", "cast_size")])).alias("_f")).select(
        id_col, "_f.feature", "_f.value").where(F.col("value") != 0)
    vocab = token_vocabulary(genre_vocab, star_vocab).select(F.col("token").alias("feature"))
    flags = (base.select(id_col, F.explode("tokens").alias("feature"))
             .join(F.broadcast(vocab), "feature")
             .select(id_col, "feature", F.lit(1.0).alias("value")))
    return numeric.unionByName(flags)


def enriched_as_table_rows(movies: DataFrame, enriched: DataFrame) -> DataFrame:
    """Enriched movies in the training path's form: parsed from their text columns."""
    one = enriched_latest(enriched)
    return one.select(
        "movie_id",
        title_year("title").alias("year"),
        runtime_number("runtime").alias("runtime"),
        F.lit(None).cast("double").alias("avg_rating"),
        pipe_list("genres").alias("genres"),
        cast_list("cast").alias("cast"),
    )


def enriched_as_requests(movies: DataFrame, enriched: DataFrame) -> DataFrame:
    """The same movies as serving requests: raw arrays split from the text, numbers as numbers."""
    one = enriched_latest(enriched)
    cast_text = F.when(F.col("cast") == "nan", F.lit("")).otherwise(F.coalesce("cast", F.lit("")))
    return one.select(
        "movie_id",
        title_year("title").alias("year"),
        runtime_number("runtime").alias("runtime"),
        F.lit(None).cast("double").alias("avg_rating"),
        F.split(F.col("genres"), r"\|").alias("genres"),
        F.split(cast_text, r"\|").alias("cast"),
    )


def feature_parity(left: DataFrame, right: DataFrame, id_col: str = "movie_id") -> DataFrame:
    """Features whose values differ between two long-form encodings, null-safe."""
    lf = left.select(id_col, "feature", F.col("value").alias("left_value"))
    rf = right.select(id_col, "feature", F.col("value").alias("right_value"))
    both = lf.join(rf, [id_col, "feature"], "full_outer")
    return both.where(~F.col("left_value").eqNullSafe(F.col("right_value")))


def scale_minmax(df: DataFrame, cols: list[str], id_col: str = "movie_id") -> DataFrame:
    """``(x - min) / (max - min)`` per column after NULLs become 0; constant columns give 0."""
    filled = df.select(id_col, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    bounds = filled.agg(*[x for c in cols for x in (F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"))])
    joined = filled.crossJoin(F.broadcast(bounds))
    out = [id_col]
    for c in cols:
        span = F.col(f"_hi_{c}") - F.col(f"_lo_{c}")
        out.append(F.when(span > 0, (F.col(c) - F.col(f"_lo_{c}")) / span).otherwise(F.lit(0.0)).alias(c))
    return joined.select(*out)


def scale_standard(df: DataFrame, cols: list[str], id_col: str = "movie_id") -> DataFrame:
    """``(x - mean) / population std`` per column; constant columns give 0."""
    moments = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"_mu_{c}"), F.stddev_pop(c).alias(f"_sd_{c}"))])
    joined = df.crossJoin(F.broadcast(moments))
    out = [id_col]
    for c in cols:
        sd = F.col(f"_sd_{c}")
        out.append(F.when(sd > 0, (F.col(c) - F.col(f"_mu_{c}")) / sd).otherwise(F.lit(0.0)).alias(c))
    return joined.select(*out)
