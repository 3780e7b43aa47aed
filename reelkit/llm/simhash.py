"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints within a number of bits of each other share a value halfway
between them. Each distinct fingerprint therefore emits all its variants
within half the distance, and a shuffle on the variants brings linked
fingerprints together, with no comparison of all pairs. A group holds at most
as many fingerprints as a ball of that radius, however large the input is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.components import components
from reelkit.session import write_and_reread

SHINGLE_WORDS, MAX_BITS, HASH_SEED = 3, 2, 42
BITS = 64
_BLOCK = 255  # so many 0s and 1s sum up within a byte


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if it is in over half of its word shingles' XXH64 hashes.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    of fewer words than a shingle has is one shingle; without words it has
    fingerprint 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, n, _BLOCK * 64):
        part = np.unpackbits(hashes[k:k + _BLOCK * 64].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += np.add.reduceat(part, np.arange(0, len(part), _BLOCK), axis=0, dtype=np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id") -> DataFrame:
    """(id, fingerprint bigint) of every whole text; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py() or b"", words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], [id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"`{id_col}` {kind}, fingerprint bigint")


def ball(radius: int) -> list[int]:
    """All 64-bit masks of up to ``radius`` ones, as signed integers."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of up to ``max_bits`` differing bits.

    For an odd distance one side of a pair lies a bit further from the value
    between them. In the group of a variant all are linked to each one within
    the smaller radius, so links to the first of those keep the group together.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    variants = (prints.select("fingerprint").distinct()
                .select("fingerprint", F.explode(F.lit(ball(far))).alias("_mask"))
                .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("_mask")).alias("variant")))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("variant"))) <= near
    first = F.expr("min(_close) over (partition by variant)")
    return (variants.withColumn("_close", F.when(close, F.col("fingerprint"))).withColumn("a", first)
            .select("a", F.col("fingerprint").alias("b"))
            .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .distinct())


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id") -> DataFrame:
    """(id, fingerprint, component_id): documents that links connect share the smallest id among them.

    Every row of ``docs`` gives a row. Texts without words have fingerprint 0
    and are linked like any other.
    """
    prints = write_and_reread(fingerprints(docs, words, id_col), "fingerprints")
    roots = components(links(prints, max_bits))
    firsts = (prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first"))
              .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = firsts.groupBy("root").agg(F.min("_first").alias("component_id"))
    named = write_and_reread(firsts.join(smallest, "root").select("fingerprint", "component_id"), "components")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
