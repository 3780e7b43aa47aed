"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut in two halves, and each half has centroids of its own, so a
pair of centroids names one of many cells. A query walks through the pairs by
the sum of its distances from both centroids, with a heap, until the cells
passed hold enough vectors. Only those are compared with it in full. How many
are enough is measured: some vectors are compared with all others first, which
shows how far a walk must go to meet the asked part of the true neighbours.
So vectors that lie in clusters need short walks, and vectors without any
structure long ones. Queries and vectors meet in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.operators.ranking import top_k_per_group
from reelkit.session import write_and_reread

CENTROIDS, SAMPLE_ROWS = 64, 20_000
#: Vectors in a block, and queries that meet it at once: a vector is copied once for so many queries.
BLOCK_ROWS, QUERY_ROWS = 4096, 16_384
#: The part of the true neighbours that walks should meet, and the number of vectors that measure their length.
RECALL, PROBES = 0.95, 256
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def usable(vectors: DataFrame, vector_col: str = "embedding", id_col: str = "vec_id") -> DataFrame:
    """(vec_id, v): vectors of doubles, without those that are null, zero or hold null, NaN or infinite numbers."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), v.alias("v"))
            .where(finite & F.exists("v", lambda x: x != 0)))


def _centroids(x: np.ndarray, k: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """K-means centres of distinct starting rows; fewer than ``k`` if there are fewer rows."""
    start = np.unique(x, axis=0)
    c = start[np.random.default_rng(seed).permutation(len(start))[:k]].copy()
    for _ in range(rounds):
        near = np.argmax(x @ c.T - (c * c).sum(1) / 2, 1)
        for j in np.unique(near):
            c[j] = x[near == j].mean(0)
    return c


def fit(vectors: DataFrame, centroids: int = CENTROIDS, sample_rows: int = SAMPLE_ROWS) -> list[np.ndarray]:
    """Centroids of the first and the second half, from at most ``sample_rows`` vectors chosen by a hash of their id."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("v").toArrow()["v"].to_pylist()
    x = np.array(rows, dtype=np.float64)
    half = x.shape[1] // 2
    return [_centroids(x[:, :half], centroids), _centroids(x[:, half:], centroids)]


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(x: np.ndarray, centres: list[np.ndarray]) -> list[np.ndarray]:
    """How far each row's halves are from their centroids: the less, the larger the inner product."""
    half = centres[0].shape[1]
    return [-(x[:, :half] @ centres[0].T), -(x[:, half:] @ centres[1].T)]


def walk(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, rows: int) -> list[int]:
    """Cells in order of the sum of both distances, until they hold ``rows`` vectors; empty cells are left out."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    d1, d2, n = first[a].tolist(), second[b].tolist(), len(b)
    heap, cells, seen = [(d1[0] + d2[0], 0, 0)], [], 0
    while heap and seen < rows:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * n + int(b[j])
        if sizes[cell]:
            cells.append(cell)
            seen += int(sizes[cell])
        if j + 1 < n:
            heapq.heappush(heap, (d1[i] + d2[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (d1[i + 1] + d2[0], i + 1, 0))
    return cells


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores and of all that may tie with the last, as products of matrices are rounded."""
    if len(scores) <= k:
        return np.arange(len(scores))
    last = np.partition(scores, len(scores) - k)[len(scores) - k]
    return np.flatnonzero(scores >= last - 1e-9 * max(1.0, abs(last)))


def walk_length(index: DataFrame, centres: list[np.ndarray], sizes: np.ndarray, k: int, recall: float, probes: int = PROBES) -> int:
    """How many vectors a walk must pass to meet the part ``recall`` of the ``k`` nearest.

    Measured on ``probes`` vectors, chosen by a hash of their id and compared with the whole ``index``.
    """
    chosen = index.orderBy(F.xxhash64("vec_id"), "vec_id").limit(probes).select("vec_id", "v").toArrow()
    own, q = chosen["vec_id"].to_numpy(), _matrix(chosen["v"].combine_chunks())
    shared = index.sparkSession.sparkContext.broadcast((own, q))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, x = shared.value
        for batch in batches:
            scores = x @ _matrix(batch.column(1)).T
            scores[ids[:, None] == batch.column(0).to_numpy()] = -np.inf
            at = np.argpartition(-scores, min(k, scores.shape[1] - 1))[:, :k].ravel()
            rows = np.repeat(np.arange(len(ids)), min(k, scores.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(rows), batch.column(2).take(pa.array(at)), pa.array(scores[rows, at])],
                                             ["probe", "cell", "score"])

    near = index.select("vec_id", "v", "cell").mapInArrow(compare, "probe bigint, cell int, score double").where("score > double('-inf')")
    rows = top_k_per_group(near, ["probe"], [F.col("score").desc(), F.col("cell").asc()], k).select("probe", "cell").collect()
    far, met = _distances(q, centres), []
    cells: dict[int, list[int]] = {}
    for probe, cell in rows:  # at most probes * k
        cells.setdefault(probe, []).append(cell)
    for probe, wanted in cells.items():
        order = np.argsort((far[0][probe][:, None] + far[1][probe]).ravel(), kind="stable")
        before = np.empty(len(order), np.int64)
        before[order] = np.cumsum(sizes[order]) - sizes[order]
        met += (before[wanted] + 1).tolist()
    return sorted(met)[max(int(np.ceil(recall * len(met))) - 1, 0)] if met else 1


def _nearest(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest vectors of a block, among those in cells that it has passed."""
    if not len(queries) or not len(vectors):
        return FOUND.empty_table()
    q, x = (_matrix(t["v"].combine_chunks()) for t in (queries, vectors))
    ids, cells = vectors["vec_id"].to_numpy(), vectors["cell"].to_numpy()
    out = []
    for row, (query, passed) in enumerate(zip(queries["query_id"].to_pylist(), queries["cells"].to_pylist())):
        if row % 512 == 0:
            rough = q[row:row + 512] @ x.T
        open_cells = np.zeros(max(int(cells.max()), *passed) + 1, bool)
        open_cells[passed] = True
        at = np.flatnonzero(open_cells[cells] & (ids != query))
        at = at[_best(rough[row % 512, at], k)]
        exact = (x[at] * q[row]).sum(1)
        for i in at[np.lexsort((ids[at], -exact))[:k]]:
            out.append((query, int(ids[i]), fsum((x[i] * q[row]).tolist())))
    columns = list(zip(*out)) or [(), (), ()]
    return pa.table(list(columns), schema=FOUND)


def search(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL, vector_col: str = "embedding",
           id_col: str = "vec_id") -> DataFrame:
    """The ``k`` vectors of largest inner product with each query: (query_id, rank, vec_id, score), nearest first.

    ``is_query`` picks the queries among the rows by ``vec_id``; a vector isn't
    its own neighbour. Ties go to the smaller id. Unusable vectors and those of
    another length than most take no part,
    rows that repeat an id are separate candidates. ``recall`` is the part of the
    true neighbours to find, about; with 1 all vectors are compared.
    """
    spark = vectors.sparkSession
    clean = usable(vectors, vector_col, id_col)
    lengths = clean.groupBy(F.size("v").alias("n")).count().orderBy(F.col("count").desc(), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    clean = clean.where(F.size("v") == lengths["n"])
    centres = spark.sparkContext.broadcast(fit(clean))
    pairs = len(centres.value[0]) * len(centres.value[1])
    half = centres.value[0].shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = centres.value
        for batch in batches:
            x = _matrix(batch.column(1))
            near = [np.argmax(h @ c.T - (c * c).sum(1) / 2, 1) for h, c in ((x[:, :half], one), (x[:, half:], two))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near[0] * len(two) + near[1], pa.int32())],
                                             ["vec_id", "v", "cell"])

    index = write_and_reread(clean.mapInArrow(place, "vec_id bigint, v array<double>, cell int"), "multi_index")
    sizes = np.zeros(pairs, np.int64)
    for cell, n in index.groupBy("cell").count().collect():  # one row a cell
        sizes[cell] = n
    starts, total = np.concatenate([[0], np.cumsum(sizes)]), int(sizes.sum())
    shared = spark.sparkContext.broadcast(sizes)
    blocks = spark.createDataFrame([(c, int(starts[c]), int(n)) for c, n in enumerate(sizes) if n],
                                   "cell int, start bigint, size bigint")
    rows = total if recall >= 1 else max(walk_length(index, centres.value, sizes, k, recall), k + 1)
    groups = -(-index.where(is_query).count() // QUERY_ROWS)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            at, reached, cells = [], [], []
            for row, distances in enumerate(zip(*_distances(x, centres.value))):
                by_block: dict[int, list[int]] = {}
                for c in walk(*distances, shared.value, rows):
                    for block in range(int(starts[c]) // BLOCK_ROWS, (int(starts[c + 1]) - 1) // BLOCK_ROWS + 1):
                        by_block.setdefault(block, []).append(c)
                at += [row] * len(by_block)
                reached += by_block
                cells += by_block.values()
            part = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(reached, pa.int32()), pa.array(cells, pa.list_(pa.int32()))],
                                             ["query_id", "v", "block", "cells"])

    # A vector's place within its cell is a hash, so a cell of any size spreads evenly over its blocks.
    place_in_cell = F.col("start") + F.pmod(F.xxhash64("vec_id"), F.col("size"))
    entries = (index.join(F.broadcast(blocks), "cell")
               .select("vec_id", "v", "cell", F.floor(place_in_cell / BLOCK_ROWS).cast("int").alias("block"),
                       F.explode(F.sequence(F.lit(0), F.lit(max(groups, 1) - 1))).alias("part")))
    queries = (index.where(is_query).select("vec_id", "v")
               .mapInArrow(visit, "query_id bigint, v array<double>, block int, cells array<int>")
               .select("query_id", "v", "cells", "block", F.pmod(F.xxhash64("query_id"), F.lit(max(groups, 1))).cast("int").alias("part")))
    found = queries.groupBy("block", "part").cogroup(entries.groupBy("block", "part")).applyInArrow(
        lambda q, v: _nearest(q, v, k), "query_id bigint, vec_id bigint, score double")
    best = top_k_per_group(found, ["query_id"], [F.col("score").desc(), F.col("vec_id").asc()], k)
    return best.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
