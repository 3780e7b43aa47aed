"""Quality classifier for documents: a factorisation machine.

Its inputs are hashed words, statistics of a text's structure and the length
that the table states for it. Each input has a weight and a short vector; the
product of two inputs' vectors weighs the pair. The sum over all pairs comes
from the square of the sum less the sum of the squares, so a score takes time
in proportion to the inputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BUCKETS, FACTORS = 2048, 8
#: At most so many labelled rows are used to fit the model.
SAMPLE_ROWS = 4000

_EDGES = np.array([0.002, 0.01, 0.03, 0.06, 0.12, 0.25, 0.5, 0.8])
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]\\^~_=+@/", b".,;:!?'\"()-", b"!", b"|", b" \t\r\v\f", b"\n")
_STATS = len(_KINDS) + 7
FEATURES = WORD_BUCKETS + _STATS * (len(_EDGES) + 1)


def features(text: bytes, stated_chars: int | None = None) -> np.ndarray:
    """Inputs of a whole text: square roots of hashed words' shares, then each statistic's bin.

    An empty text has no words; all its statistics are 0. ``stated_chars`` is
    the length that the table states, null if it doesn't.
    """
    out = np.zeros(FEATURES, np.float32)
    words = text.lower().split()
    n, size = max(1, len(words)), max(1, len(text))
    if words:
        hashed = np.fromiter(map(crc32, words), np.uint32, len(words)) % WORD_BUCKETS
        out[:WORD_BUCKETS] = np.sqrt(np.bincount(hashed, minlength=WORD_BUCKETS) / n)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    long = sum(a == b for a, b in pairwise(words)) / n
    stats = [1 - len(text.translate(None, kind)) / size for kind in _KINDS]
    stats += [len(set(words)) / n, 1 - len(set(lines)) / max(1, len(lines)), long, min(1.0, size / n / 32),
              min(1.0, len(words) / 400), min(1.0, len(words) / 20000),
              min(1.0, abs((len(text) if stated_chars is None else stated_chars) - len(text)) / size)]
    bins = np.searchsorted(_EDGES, stats) + np.arange(_STATS) * (len(_EDGES) + 1)
    out[WORD_BUCKETS + bins] = 1 / np.sqrt(_STATS)
    return out


@dataclass
class FactorisationMachine:
    """Weights of a fitted model; ``vectors`` has a row of ``FACTORS`` numbers for each input."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Bias, single inputs and all pairs of inputs, by the sum-of-squares identity."""
        return self.bias + x @ self.weights + ((x @ self.vectors) ** 2 - (x * x) @ (self.vectors ** 2)).sum(1) / 2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def train(x: np.ndarray, y: np.ndarray, epochs: int = 30, rate: float = 0.02, decay: float = 1e-5,
          seed: int = 5) -> FactorisationMachine:
    """Fit by Adam steps on the logistic loss. With labels of one kind, or none, all scores are their mean or 0.5."""
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(FEATURES, np.float32),
                                 rng.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32))
    if len(set(y.tolist())) < 2:
        model.vectors[:] = 0
        model.bias = (30.0 if y[0] else -30.0) if len(y) else 0.0
        return model
    moments = [np.zeros((2, *np.shape(p)), np.float32) for p in (model.bias, model.weights, model.vectors)]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 128)):
            step += 1
            b, off = x[rows], (model.scores(x[rows]) - y[rows]).astype(np.float32) / len(rows)
            sums = b @ model.vectors
            grads = (off.sum(), b.T @ off + decay * model.weights,
                     b.T @ (off[:, None] * sums) - ((b * b).T @ off)[:, None] * model.vectors + decay * model.vectors)
            moves = []
            for g, m in zip(grads, moments):
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.001 * (g * g - m[1])
                moves.append(rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8))
            model.bias -= float(moves[0])
            model.weights -= moves[1]
            model.vectors -= moves[2]
    return model


def held_out(id_col: Column) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _inputs(docs: DataFrame) -> DataFrame:
    stated = F.col("n_chars").cast("bigint") if "n_chars" in docs.columns else F.lit(None).cast("bigint")
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"), stated.alias("n_chars"))


def _rows(batch: pa.RecordBatch, at: int = 0, n: int | None = None) -> np.ndarray:
    part = batch.slice(at, n)
    return np.stack([features(t.as_py() or b"", c.as_py()) for t, c in zip(part.column(1), part.column(2))])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit a model to ``labels`` (doc_id, quality), without held-out documents.

    Only the ``sample_rows`` labelled rows that come first by a hash of their
    id are used, which bounds what the driver gathers.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").where(~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").cast("int").alias("quality")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blobs = [features(t.as_py() or b"", c.as_py()).astype(np.float16).tobytes()
                     for t, c in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([pa.array(blobs, pa.binary()), batch.column(3)], ["x", "y"])

    sample = (_inputs(docs).join(F.broadcast(chosen), "doc_id").orderBy("doc_id")
              .select("doc_id", "text", "n_chars", "quality").mapInArrow(run, "x binary, y int").toArrow())
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return train(x, sample["y"].to_numpy().astype(np.float32))


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """(doc_id, score) of every whole text: how likely it is good, from 0 to 1. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.scores(_rows(batch, k, 256)) for k in range(0, len(batch), 256)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(parts or [np.zeros(0)]).astype(np.float64))], ["doc_id", "score"])

    return _inputs(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def keep(docs: DataFrame, model: FactorisationMachine, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    stated = "n_chars" in docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                chars = part.column("n_chars").to_pylist() if stated else [None] * len(part)
                x = np.stack([features((t or "").encode("utf-8", "replace"), c)
                              for t, c in zip(part.column("text").to_pylist(), chars)])
                yield part.filter(pa.array(shared.value.scores(x) >= least))

    return docs.mapInArrow(run, docs.schema)
