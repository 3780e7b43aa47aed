"""Ranks, running sums and AUC over enough rows that partition borders are sampled."""

import numpy as np
from pyspark.sql import functions as F
from reelkit.operators.ranking import global_rank


def test_ranks_are_complete_with_more_columns_written_out(spark, tmp_path):
    n = 100_000
    rows = spark.range(n).select("id", F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 20).alias("note"))
    global_rank(rows, [F.col("key"), F.col("id")], num_partitions=16).write.parquet(str(tmp_path / "ranked"))
    back = spark.read.parquet(str(tmp_path / "ranked")).orderBy("key", "id").toPandas()
    assert back["rank"].tolist() == list(range(1, n + 1))
