"""Declared schemas of the landed tables, and their readers and writers.

Every table is read with a declared schema, so a file with a drifted or
missing column fails loudly instead of widening the plan. Parquet is the
default format; header CSV is read with the same schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

ENRICHED_MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("runtime", T.StringType()),
    T.StructField("cast", T.StringType()),
    T.StructField("tmdb_genres", T.StringType()),
])

PROVIDER_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("request_path", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CHUNK_STATS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("count", T.LongType()),
    T.StructField("chunk", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("runtime", T.IntegerType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("cast", T.ArrayType(T.StringType())),
    T.StructField("cast_size", T.IntegerType()),
    T.StructField("user_rating", T.DoubleType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("query", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("selection_source", T.StringType()),
    T.StructField("selected_movie_id", T.LongType()),
    T.StructField("selected_provider_id", T.LongType()),
])

SCHEMAS = {
    "movies": MOVIES,
    "enriched_movies": ENRICHED_MOVIES,
    "provider_docs": PROVIDER_DOCS,
    "ratings": RATINGS,
    "chunk_stats": CHUNK_STATS,
    "score_requests": SCORE_REQUESTS,
    "search_requests": SEARCH_REQUESTS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet", columns: list[str] | None = None) -> DataFrame:
    """Read one table with a declared schema; ``columns`` prunes the scan."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        df = reader.option("header", True).option("escape", '"').csv(path)
    else:
        df = reader.format(fmt).load(path)
    if columns:
        df = df.select(*columns)
    return df


CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType, line: str = "line") -> DataFrame:
    """The records of one CSV file with their 1-based position in it as ``line``.

    Text comes back as it was written: with commas, quotes, line breaks and
    outer blanks. A quoted empty field is an empty text, an unquoted one is
    null. As records may span lines, Spark reads the file in one task, which
    also keeps their order; spread the rows before heavy work.
    """
    rows = spark.read.schema(schema).options(multiLine=True, nullValue="\0", **CSV_TEXT).csv(path)
    return rows.withColumn(line, F.monotonically_increasing_id() + 1)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table by name from the folder ``root``."""
    return read_table(spark, table_path(root, name), SCHEMAS.get(name))


class Tables:
    """The landed tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return load(self.spark, self.root, name)
        raise AttributeError(name)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path`` (Parquet by default, header CSV on request)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        writer.format(fmt).save(path)
    return path
