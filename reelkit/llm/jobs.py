"""Jobs over the landed text tables of a folder: each reads its tables, applies one operator and returns all results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm import (bpe, licenses, mixing, neighbours, ngrams, packing, pii, quality, rules, simhash, warc)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with its place and how much of the notice's wording is there."""
    return licenses.scan(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, equal payloads once, and list the records read back from them."""
    archives = warc.write_archives(read(spark, folder, "pages"))
    return warc.read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality from the labelled documents and score all, marking those kept from training."""
    docs = read(spark, folder, "documents")
    scores = quality.score(docs, quality.fit(docs, read(spark, folder, "labels")))
    return scores.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's wording is by what all other documents write."""
    return ngrams.score(read(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    return neighbours.search(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the exact patterns' spans, and all spans."""
    found = pii.detect(read(spark, folder, "documents"))
    kinds = F.transform(F.split("base", ","), lambda span: F.substring_index(span, ":", 1))
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to token ids and decode them again; digests show both."""
    return bpe.decode(bpe.encode(read(spark, folder, "documents"))).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources by weight takes."""
    return mixing.mix(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return rules.judge(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def periodic_run_digests(found: DataFrame) -> DataFrame:
    """What ``periodicity.find_runs`` found, in short: each document's number of runs, its longest run, and digests.

    The longest run is that of the smallest start, then period, where several are as long; without runs it is null.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"], r["period"], r["length"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    start, period, length = longest["start"], longest["period"], longest["length"]
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies when all are packed into training sequences."""
    return packing.pack(read(spark, folder, "documents")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
