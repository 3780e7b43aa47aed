"""Mixing sources to target weights by weighted fair queueing.

Documents of each source are shuffled by a hash. A document's virtual finish
time is the number of tokens its source has sent when the document ends,
divided by the source's target; a source that must repeat sends its documents
again in the same order. All copies are then range-sorted by finish time, and
the mix takes them until the total budget is used up, so at any cut every
source has had its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.operators.ranking import running_sums
from reelkit.session import write_and_reread

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
WORD = r"[^ \x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: its size, where it starts in source order, and its target (source, source_size, start, target).

    ``sizes`` has source and size. Sources sorted by code point, null last, get
    the weights in turn and share the total of all sizes; a target stops at
    ``max_repeats`` times the source's size, and the rest is shared again by
    weight until no target is above. All targets are 0 if all sizes are.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("_one", F.lit(1))
    cum = running_sums(per, [F.col("source").asc_nulls_last()], ["source_size", "_one"])
    turn = F.array(*map(F.lit, weights))[((F.col("_one_cum") - 1) % len(weights)).cast("int")]
    named = write_and_reread(cum.select(
        "source", "source_size", (F.col("source_size_cum") - F.col("source_size")).alias("start"),
        turn.cast("double").alias("_weight"), (F.col("source_size") * max_repeats).cast("double").alias("_cap")),
        "source_targets")
    level, share = -1.0, 0.0
    while level < share:
        level = share
        full = F.col("_cap") <= F.col("_weight") * level
        row = named.agg(F.sum("source_size"), F.sum(F.when(full, F.col("_cap")).otherwise(0.0)),
                        F.sum(F.when(full, 0.0).otherwise(F.col("_weight")))).first()
        total, used, open_weight = (float(x or 0) for x in row)
        share = (total - used) / open_weight if open_weight else level
    return named.select("source", "source_size", "start",
                        F.least("_cap", F.col("_weight") * level).alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
        seed: int = 11, id_col: str = "doc_id", row_col: str | None = None) -> DataFrame:
    """How often the mix takes each document: (id, size, source_size, target, copies, taken).

    A null text has size 0 and is never taken. Each row is a document of its
    own, rows with one id included. Documents without words, in sources of size
    0 or past the budget have 0 copies. A rerun takes the same documents. If
    rows have a whole number of their own in ``row_col``, the result has it too.
    """
    sized = write_and_reread(docs.select(
        F.col(id_col).alias("id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        (F.monotonically_increasing_id() if row_col is None else F.col(row_col)).alias("_row"))
        .withColumn("_shuffle", F.xxhash64(F.lit(seed), "id")), "mixing_sizes")
    targets = source_targets(sized, weights, max_repeats)
    budget = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    queued = running_sums(sized, [F.col("source").asc_nulls_last(), F.col("_shuffle"), F.col("id"), F.col("_row")],
                          ["size"])
    done = F.col("size_cum") - F.col("start") + F.col("_copy") * F.col("source_size")
    copies = (queued.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .withColumn("_finish", F.when(F.col("target") > 0, done / F.col("target")).otherwise(F.lit(1e300)))
              .select("id", "_row", "size", "source_size", "target", "_copy", "_finish"))
    sent = running_sums(copies, [F.col("_finish"), F.col("_row"), F.col("_copy")], ["size"])
    taken = (F.col("size_cum") <= budget) & (F.col("size") > 0)
    return (sent.groupBy("_row", "id", "size", "source_size", "target")
            .agg(F.count_if(taken).alias("copies"))
            .select(F.col("id").alias(id_col), *([F.col("_row").alias(row_col)] if row_col else []), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
