"""Language-model scores by stupid backoff over every word of the collection.

A word after another scores the share of that pair among all that follow the
first; an unseen pair falls back to a fixed part of the word's own share. What
a document itself adds to the counts is left out, so its score says how others
write.

Documents are dealt to chunks of bounded size. A chunk counts its words and
pairs once and sends their hashes of 64 bits, sorted and cut into ranges; each
range is summed over all chunks, and the sums go back in the order in which the
hashes came. So a pair that every document has is one number a chunk, and no
table of words is gathered in one place.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BACKOFF = 0.4
#: What counts for a word that no other document has.
UNSEEN = 0.5
#: Bytes of text in a chunk, about; a range of hashes gets what two chunks send.
CHUNK_BYTES = 8 << 20
#: Odd, so that pairs that share one word never have the same hash.
_FIRST = np.uint64(0x9E3779B97F4A7C15)


class Grams(NamedTuple):
    """Words and pairs of a chunk's texts; a pair stands at the place of its first word."""

    lengths: np.ndarray
    words: np.ndarray
    firsts: np.ndarray
    pairs: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def split(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, in lower case for A-Z."""
    return (text or b"").lower().split()


def grams(texts: pa.ChunkedArray) -> Grams:
    """Number the distinct words of all texts, then the distinct pairs; ``hashes`` and ``counts`` are by number."""
    known: defaultdict[bytes, int] = defaultdict()
    known.default_factory = known.__len__
    found = []
    for text in texts:
        words = split(text.as_py())
        found.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
    lengths = np.array([len(x) for x in found], np.int64)
    words = np.concatenate([*found, np.zeros(0, np.int64)])
    follows = np.ones(len(words), bool)
    follows[np.cumsum(lengths)[lengths > 0] - 1] = False
    firsts = np.flatnonzero(follows)
    n = max(len(known), 1)
    codes, pairs, counts = np.unique(words[firsts] * n + words[firsts + 1], return_inverse=True, return_counts=True)
    one = np.frombuffer(b"".join(blake2b(w, digest_size=8).digest() for w in known), np.uint64)
    return Grams(lengths, words, firsts, pairs + len(known), np.concatenate([one, one[codes // n] * _FIRST + one[codes % n]]),
                 np.concatenate([np.bincount(words, minlength=len(known)), counts]))


def pack(numbers: np.ndarray) -> bytes:
    """Numbers of 64 bits by planes of bytes: small ones leave whole planes of zeros, which shuffles compress away."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def _own(documents: np.ndarray, numbers: np.ndarray, n: int) -> np.ndarray:
    """How often the document at each place has the gram that stands there."""
    _, place, count = np.unique(documents * n + numbers, return_inverse=True, return_counts=True)
    return count[place]


def log_scores(found: Grams, total: np.ndarray, everything: int) -> np.ndarray:
    """The score of each text, from the whole collection's count of each gram and of all words."""
    at = np.repeat(np.arange(len(found.lengths)), found.lengths)
    others = np.log(np.maximum(total[found.words] - _own(at, found.words, len(total)), UNSEEN))
    gain = others - np.log(np.maximum(everything - found.lengths, 1))[at]
    shared = total[found.pairs] - _own(at[found.firsts], found.pairs, len(total))
    gain[found.firsts + 1] = np.where(shared > 0, np.log(np.maximum(shared, 1)) - others[found.firsts],
                                      gain[found.firsts + 1] + np.log(BACKOFF))
    return np.bincount(at, gain, len(found.lengths))


def score(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, id_col: str = "doc_id") -> DataFrame:
    """(id, n_words, log_score, mean_log_score) of every document, in natural logarithms.

    A text without words has score 0 and no mean. Rows that repeat an id are
    scored together.
    """
    texts = docs.select(F.col(id_col), F.col("text").cast("binary").alias("text"))

    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"words": [sum(len(split(t.as_py())) for t in batch.column(0))],
                                              "bytes": [pc.sum(pc.binary_length(batch.column(0))).as_py() or 0]})

    everything, size = texts.select("text").mapInArrow(measure, "words bigint, bytes bigint").agg(
        F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    chunks = size // chunk_bytes + 1
    ranges = chunks // 2 + 1
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)

    def send(part: pa.Table) -> pa.Table:
        found = grams(part["text"])
        order = np.argsort(found.hashes)
        hashes, counts = found.hashes[order], found.counts[order]
        cuts = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
        rows = [(k, pack(np.diff(hashes[a:b], prepend=np.uint64(0))), pack(counts[a:b]))
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.table({"chunk": pa.array([part["chunk"][0].as_py()] * len(rows), pa.int64()),
                         "range": pa.array([r[0] for r in rows], pa.int64()),
                         "hashes": pa.array([r[1] for r in rows], pa.binary()),
                         "counts": pa.array([r[2] for r in rows], pa.binary())})

    def add(part: pa.Table) -> pa.Table:
        hashes = [np.cumsum(unpack(x.as_py(), np.uint64), dtype=np.uint64) for x in part["hashes"]]
        counts = np.concatenate([unpack(x.as_py()) for x in part["counts"]])
        _, place = np.unique(np.concatenate(hashes), return_inverse=True)
        elsewhere = np.bincount(place, counts).astype(np.int64)[place] - counts
        cuts = np.cumsum([len(x) for x in hashes])[:-1]
        return pa.table({"chunk": part["chunk"], "range": part["range"],
                         "elsewhere": pa.array([pack(x) for x in np.split(elsewhere, cuts)], pa.binary())})

    def finish(part: pa.Table, sums: pa.Table) -> pa.Table:
        found = grams(part["text"])
        total = found.counts.copy()
        if len(total):
            total[np.argsort(found.hashes)] += np.concatenate([unpack(x.as_py()) for x in sums.sort_by("range")["elsewhere"]])
        return pa.table([part[id_col], pa.array(found.lengths), pa.array(log_scores(found, total, everything))],
                        [id_col, "n_words", "log_score"])

    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64(id_col, "text"), F.lit(chunks)))
    sums = (dealt.groupBy("chunk").applyInArrow(send, "chunk bigint, range bigint, hashes binary, counts binary")
            .groupBy("range").applyInArrow(add, "chunk bigint, range bigint, elsewhere binary"))
    kind = docs.schema[id_col].dataType.simpleString()
    return (dealt.groupBy("chunk").cogroup(sums.groupBy("chunk"))
            .applyInArrow(finish, f"`{id_col}` {kind}, n_words bigint, log_score double")
            .groupBy(id_col).agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
            .withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))))
