"""The pipeline that turns raw documents into token ids for training.

Each stage takes all documents that the stage before kept, as a table, and
returns a new one. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm import bpe, jobs, mixing, pii, quality, simhash
from reelkit.session import fresh_work_dir, write_and_reread

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Whole texts go to Python workers in batches of so many rows. Workers serve several stages and keep the memory of the largest.
BATCH_ROWS = 1000


def bounded_batches(spark: SparkSession) -> None:
    """Let the session hand over ``BATCH_ROWS`` documents at once; it holds when the stage's result is computed later."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.5. It learns from the labelled raw documents."""
    bounded_batches(spark)
    model = quality.fit(jobs.read(spark, sf_dir, "documents"), jobs.read(spark, sf_dir, "labels"))
    return quality.keep(docs.select(*COLUMNS), model)


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``_row``, as ids may repeat or be null. They are written, so it stays."""
    return write_and_reread(docs.select(*COLUMNS).withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that of the smallest id; every row counts, whatever its id."""
    bounded_batches(spark)
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows.withColumn("_key", F.struct("doc_id", "_row")), id_col="_key")
    others = write_and_reread(groups.where("_key != component_id").select("_key._row"), "dropped_copies")
    return rows.join(others, "_row", "left_anti").select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind in brackets."""
    bounded_batches(spark)
    return pii.mask(docs.select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document as many rows as the mix takes of it; documents that it doesn't take go.

    The table of copies grows with the documents, so it is merged at every size and never broadcast.
    """
    rows = numbered(docs)
    copies = write_and_reread(mixing.mix(rows, row_col="_row").where("copies > 0")
                              .select("_row", F.col("copies").cast("int").alias("_copies")), "mixed_copies")
    return (rows.join(copies.hint("merge"), "_row")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: (doc_id, token_ids, n_tokens)."""
    bounded_batches(spark)
    return bpe.encode(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written to a table that the next one reads."""
    docs, folder = jobs.read(spark, sf_dir, "documents"), fresh_work_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
