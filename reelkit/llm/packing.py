"""Packing documents into training sequences, shortest pack first over the histogram of their lengths.

Planning needs only how many pieces there are of each length, whatever the
number of documents. Lengths are placed from the longest down, always into
the pack with the most room, and as counts: all packs with the same content
are one group. What each group takes is noted as ranks among the pieces of a
length; a document finds its place by its own rank.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelkit.session import write_and_reread

SEQUENCE_TOKENS, END_ID = 2048, 1
#: A worker remembers the ids of so many words at most.
REMEMBERED = 200_000

PLAN = ("source", "start", "rank", "count", "length", "sequence", "offset")


def plan(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where all pieces of each length go, as rows of PLAN.

    A row says: of the pieces of length ``source``, the ``count`` ones from
    ``rank`` on give ``length`` tokens from ``start`` on to as many sequences
    from ``sequence`` on, behind ``offset`` tokens there. As few sequences are
    opened as the tokens need. Once all are open, a piece that fits nowhere
    fills the emptiest pack and its rest is placed later as a shorter piece.
    The last tokens go to sequences of falling powers of two, so none needs padding.
    """
    tokens = sum(length * count for length, count in histogram.items())
    closed, opened = tokens // capacity, 0
    packs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)  # by room: first sequence, number, tokens held
    last = [1 << b for b in range(capacity.bit_length()) if tokens % capacity >> b & 1]
    for k, room in enumerate(reversed(last)):
        packs[room].append((closed + k, 1, 0))
    waiting = defaultdict(list, {length: [(length, 0, 0, count)] for length, count in histogram.items() if length})
    rows, most = [], max(last, default=0)
    for length in range(capacity, 0, -1):
        while waiting[length]:
            source, start, rank, count = waiting[length].pop()
            while count:
                while most and not packs[most]:
                    most -= 1
                if most < length and closed > opened:
                    room, (first, number, held) = capacity, (opened, closed - opened, 0)
                    opened += min(count, number)
                else:
                    room = most
                    first, number, held = packs[room].pop()
                    if number > count:
                        packs[room].append((first + count, number - count, held))
                placed, taken = min(count, number), min(length, room)
                rows.append((source, start, rank, placed, taken, first, held))
                if room > taken:
                    packs[room - taken].append((first, placed, held + taken))
                    most = max(most, room - taken)
                if length > taken:
                    waiting[length - taken].append((source, start + taken, rank, placed))
                rank, count = rank + placed, count - placed
    return np.array(rows, np.int64).reshape(-1, len(PLAN))


class WordEncoder(dict):
    """Token ids of words, packed as little-endian integers, by a BPE tokenizer file with word ends.

    Such a tokenizer lower-cases and drops white space, so no token reaches
    beyond a word and words seen before need no second look. Plain words are
    merged by tiktoken, with the space as the mark of a word's end; it is many
    times as fast as the tokenizer itself, which encodes all others.
    """

    _plain = re.compile(r"[!-~\xc0-\xff]+").fullmatch
    _pieces = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\xff]+|[0-9]|[^a-z\xdf-\xf6\xf8-\xff0-9]+").findall

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        model = json.loads(tokenizer)["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.code = "H" if max(vocabulary.values()) < 1 << 16 else "I"
        # Byte-level vocabularies write the bytes that don't print as the characters from 256 on.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*printed}))}
        ranks = {bytes([b]): b for b in range(256)}
        ranks |= {bytes([b, 32]): 256 + b for b in range(256) if b != 32}
        self._packed: dict[int, bytes] = {}
        for name in [*(c + e for c in byte for e in ("", end)), *map("".join, model["merges"])]:
            raw = bytes(byte[c] for c in name.removesuffix(end)) + b" " * name.endswith(end)
            self._packed[ranks.setdefault(raw, len(ranks) + 1)] = array(self.code, [vocabulary[name]]).tobytes()
        self._merge = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self._plain(text):
            ids = b"".join([self._packed[i] for piece in self._pieces(text.lower()) for i in self._merge(piece + " ")])
        else:
            ids = array(self.code, self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=1)
def _worker_encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the 49k vocabulary with word ends in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def _encoded(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str) -> DataFrame:
    """(id, ids, tokens, part, rest, full_rank, rest_rank): a document's full pieces and its rest, ranked within its task."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = _worker_encoder(shared.value), TaskContext.get().partitionId(), [0] * (capacity + 1)
        end = array(encoder.code, [end_id])
        for batch in batches:
            ids = [encoder.encode(text.as_py() or b"") + end.tobytes() for text in batch.column(1)]
            rows = []
            for packed in ids:
                tokens = len(packed) // end.itemsize
                full, rest = divmod(tokens, capacity)
                rows.append((tokens, part, rest, seen[capacity], seen[rest]))
                seen[capacity] += full
                seen[rest] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), *map(pa.array, np.array(rows, np.int64).reshape(-1, 5).T)],
                ["id", "ids", "tokens", "part", "rest", "full_rank", "rest_rank"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"id {kind}, ids binary, tokens bigint, part bigint, rest bigint, full_rank bigint, rest_rank bigint")


class Places:
    """Looks up where pieces go in a plan."""

    def __init__(self, rows: np.ndarray, capacity: int):
        self.rows, self.capacity = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))], capacity
        self.cuts, group = np.unique(self.rows[:, 0] * (capacity + 1) + self.rows[:, 1], return_inverse=True)
        self.keys = (group << 48) + self.rows[:, 2]

    def of(self, source: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Rows (piece, start, length, sequence, offset) for pieces of length ``source`` with these ranks."""
        piece, start, found = np.arange(len(source)), np.zeros(len(source), np.int64), [np.zeros((0, 5), np.int64)]
        while len(piece):
            group = np.searchsorted(self.cuts, source[piece] * (self.capacity + 1) + start)
            row = self.rows[np.searchsorted(self.keys, (group << 48) + rank[piece], "right") - 1]
            found.append(np.stack([piece, start, row[:, 4], row[:, 5] + rank[piece] - row[:, 2], row[:, 6]], axis=1))
            start = start + row[:, 4]
            going = start < source[piece]
            piece, start = piece[going], start[going]
        return np.concatenate(found)


def pack(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
         id_col: str = "doc_id") -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and pack all tokens into sequences of ``capacity``.

    Returns a row for each piece: (id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset), with the CRC-32 of its ids as little-endian unsigned
    32-bit integers. Texts longer than a sequence are cut after each full one.
    All sequences are full but for the last few, whose lengths are falling
    powers of two. A null text counts as empty and gives one token. Rows with
    null or repeated ids are packed like others; other columns are not carried.
    """
    tokenizer = tokenizer_json(tokenizer_file)
    encoded = write_and_reread(_encoded(docs, tokenizer, capacity, end_id, id_col), "packing_ids")
    full_and_rest = f"stack(2, {capacity}L, tokens div {capacity}, rest, 1L) as (length, n)"
    sizes = write_and_reread(encoded.selectExpr("part", full_and_rest).groupBy("part", "length").agg(F.sum("n").alias("n")),
                             "packing_lengths")
    histogram = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect() if r.length and r.n}
    places = docs.sparkSession.sparkContext.broadcast(Places(plan(histogram, capacity), capacity))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    earlier = sizes.select("part", "length", before.alias("before"))
    full = earlier.where(F.col("length") == capacity).select("part", F.col("before").alias("full_before"))
    ranked = (encoded.join(earlier.join(full, "part").withColumnRenamed("length", "rest"), ["part", "rest"])
              .select("id", "ids", "tokens", "rest", (F.col("full_rank") + F.col("full_before")).alias("full_rank"),
                      (F.col("rest_rank") + F.col("before")).alias("rest_rank")))
    code = WordEncoder(tokenizer).code

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, rest, full_rank, rest_rank = (batch.column(k).to_numpy() for k in range(2, 6))
            full = tokens // capacity
            doc = np.repeat(np.arange(len(tokens)), full)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
            has_rest = np.flatnonzero(rest)
            doc, begin = np.append(doc, has_rest), np.append(nth * capacity, (full * capacity)[has_rest])
            found = places.value.of(np.append(np.full(len(nth), capacity), rest[has_rest]),
                                    np.append(full_rank[doc[:len(nth)]] + nth, rest_rank[has_rest]))
            doc, start = doc[found[:, 0]], begin[found[:, 0]] + found[:, 1]
            order = np.lexsort((start, doc))
            doc, start, (length, sequence, offset) = doc[order], start[order], found[order, 2:].T
            sums, last, ids = [], -1, b""
            for k, a, n in zip(doc.tolist(), start.tolist(), length.tolist()):
                if k != last:
                    last, ids = k, np.frombuffer(batch.column(1)[k].as_py(), code).astype("<u4")
                sums.append(zlib.crc32(ids[a:a + n]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), *map(pa.array, (start, length, np.array(sums, np.int64), tokens[doc],
                                                                   sequence, offset))],
                [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    kind = docs.schema[id_col].dataType.simpleString()
    return ranked.mapInArrow(run, f"`{id_col}` {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                                  "sequence_id bigint, offset bigint")
