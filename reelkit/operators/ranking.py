"""Global ranks, running sums and dense indices without a single-partition window.

An unpartitioned window moves every row into one task. Here rows are
range-partitioned on the sort keys and written once with their partition
number; both the partition totals and the rows are then read from that one
table, so they always agree. Each partition is numbered or summed by itself
and shifted by the totals of all earlier partitions. The offsets hold one row
per partition, so their broadcast is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.session import write_and_reread


def running_sums(df: DataFrame, order: list[Column], cols: list[str],
                 num_partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums ``<col>_cum`` of ``cols`` over all rows in ``order``.

    ``order`` must end in a unique key so that the sums are stable. Nulls count as zero.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = write_and_reread(
        df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()), "running_sums")
    totals = ranged.groupBy("_pid").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                      for c in cols])
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), "_pid")
    return (out.withColumns({f"{c}_cum": F.coalesce(F.sum(c).over(inside), F.lit(0)) + F.col(f"_o_{c}")
                             for c in cols})
            .drop("_pid", *[f"_o_{c}" for c in cols]))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number over a total ``order`` of all rows.

    ``order`` must end in a unique key so that the numbering is stable.
    """
    counted = running_sums(df.withColumn("_one", F.lit(1)), order, ["_one"], num_partitions)
    return counted.withColumn(name, F.col("_one_cum").cast("bigint")).drop("_one", "_one_cum")


def dense_index(keys: DataFrame, key: str, name: str,
                num_partitions: int | None = None) -> DataFrame:
    """Map each distinct ``key`` to its 0-based position in ascending order."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    ranked = global_rank(distinct, [F.col(key).asc()], "_r", num_partitions)
    return ranked.select(key, (F.col("_r") - 1).alias(name))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered 1..k.

    ``row_number() <= k`` is planned as a group limit, which keeps only k
    rows per group on the map side before the shuffle, so a hot group costs
    k rows per task rather than its full size.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= k))
