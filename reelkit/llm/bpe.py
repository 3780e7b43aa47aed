"""Byte-level BPE encoding and decoding by dynamic programming over byte prefixes.

Each byte prefix of a piece of text has exactly one valid last token: the one
that ends the prefix's encoding. It is the vocabulary token that ends there
and forms a valid pair with the last token of the prefix before it. Storing
that token per prefix makes encoding linear in the bytes, appends exact, and
edits cheap, as only prefixes that reach past the edit are computed anew.

A text is first cut into pieces by the split pattern; merges never cross
pieces, so pieces are encoded separately and their ids are reused.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Stretches up to this many characters are remembered by a worker, and so many of them at most (about 40 MB).
REMEMBERED_CHARS, REMEMBERED = 48, 250_000
#: So many pairs of tokens are remembered with whether they may stand side by side (about 30 MB).
REMEMBERED_PAIRS = 250_000
#: Texts are encoded and returned in slices of about so many characters.
SLICE_CHARS = 1 << 21


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """The ranks of all tokens from the lines of a rank file: a token in base64, a space, its rank."""
    return {base64.b64decode(t): int(i) for t, i in map(bytes.split, lines.splitlines()) if t}


class Vocabulary:
    """Token ranks with the question whether two tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tails = {t[k:] for t in ranks for k in range(len(t))}
        self._ends: dict[bytes, list] = {}
        self._starts: dict[bytes, list] = {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}

    @classmethod
    def parse(cls, lines: bytes) -> Vocabulary:
        return cls(parse_ranks(lines))

    def merged(self, data: bytes, below: int = 1 << 62) -> list[bytes]:
        """The encoding by definition, with ranks under ``below``: join the adjacent pair of lowest rank, again and again."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], 1 << 62))
            if self.ranks.get(parts[best] + parts[best + 1], below) >= below:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _edge(self, token: bytes, right: bool) -> list[tuple[bytes, int]]:
        """The parts that lie at one end of a token while it is built, first to last, each with the rank that ends it."""
        edge, rank = [], 1 << 62
        while True:
            edge.append((token, rank))
            if len(token) == 1:
                return edge[::-1]
            rank = self.ranks[token]
            token = self.merged(token, rank)[-1 if right else 0]

    def adjoins(self, left: bytes, right: bytes) -> bool:
        """Whether the encoding of both tokens' bytes is just these two tokens (left may be empty).

        It is, unless a part at the end of the left token and one at the start
        of the right token would merge before either of them is used up by its
        own token. Merges happen by rank, and from left to right within a rank.
        """
        ends, starts = self._ends, self._starts
        if right not in starts:
            starts[right], ends[right] = self._edge(right, False), self._edge(right, True)
        if not left:
            return True
        a, b, i, j = ends[left], starts[right], 0, 0
        rank_of = self.ranks.get
        while True:
            (x, x_end), (y, y_end) = a[i], b[j]
            rank = rank_of(x + y)
            if rank is not None and rank < x_end and rank <= y_end:
                return False
            if x_end <= y_end:
                if i == len(a) - 1:
                    return True
                i += 1
            else:
                j += 1


class PrefixEncoding:
    """The encoding of one piece, with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, b""
        self.last: list[bytes] = [b""]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; stored prefixes stay as they are."""
        self.data += more
        data, last, vocabulary = self.data, self.last, self.vocabulary
        ranks, tails, pairs = vocabulary.ranks, vocabulary.tails, vocabulary.pairs
        for end in range(len(last), len(data) + 1):
            start = end - 1
            while start >= 0 and (tail := data[start:end]) in tails:
                if tail in ranks:
                    pair = last[start], tail
                    valid = pairs.get(pair)
                    if valid is None:
                        if len(pairs) >= REMEMBERED_PAIRS:
                            pairs.clear()
                        valid = pairs[pair] = vocabulary.adjoins(*pair)
                    if valid:
                        last.append(tail)
                        break
                start -= 1
            if len(last) == end:
                raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``, keeping all prefixes before them."""
        rest = new + self.data[end:]
        self.data = self.data[:start]
        del self.last[start + 1:]
        self.append(rest)

    def tokens(self) -> list[int]:
        """Ids from first to last, read from the stored last tokens backwards."""
        out, end = [], len(self.data)
        while end:
            out.append(self.vocabulary.ranks[self.last[end]])
            end -= len(self.last[end])
        return out[::-1]


#: The split pattern with its classes written out for the characters up to U+024F, where the faster ``re`` serves.
_LETTER, _NUMBER, _SPACE = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0"
_PLAIN_SPLIT = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
    f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall
_SPLIT = regex.compile(SPLIT_PATTERN).findall
_NOT_PLAIN = re.compile(r"[\x1c-\x1f\u0250-\U0010ffff]").search
_SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)").search


class Encoder:
    """Encodes texts, remembering the packed ids of short stretches seen before.

    A piece always starts at a space that a non-space follows, so a text may be
    cut there and the ids of the stretches be joined. New stretches are encoded
    in sorted order: each differs from the last near its end only, so it is an
    edit that keeps the stored prefixes they share.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._piece = PrefixEncoding(vocabulary)
        self._after_space: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in (_SPLIT if _NOT_PLAIN(text) else _PLAIN_SPLIT)(text):
            data = piece.encode("utf-8", "replace")
            rank = self.vocabulary.ranks.get(data)
            if rank is not None:
                ids.append(rank)
                continue
            same = 0
            for old, new in zip(self._piece.data, data):
                if old != new:
                    break
                same += 1
            self._piece.replace(same, len(self._piece.data), data[same:])
            ids += self._piece.tokens()
        return array("I", ids).tobytes()

    def _packed(self, text: str) -> bytes:
        if _SPACE_BEFORE_SPACE(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        known = self._after_space
        return self._encode(first) + b"".join([known.get(x) or self._encode(" " + x) for x in rest])

    def packed(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; ``texts`` is read twice."""
        new: set[str] = set()
        for text in texts:
            new.update(text.split(" "))
        if len(self._after_space) + len(new) > REMEMBERED:
            self._after_space.clear()
        for stretch in sorted(x for x in new if x not in self._after_space and len(x) <= REMEMBERED_CHARS)[:REMEMBERED]:
            self._after_space[stretch] = self._encode(" " + stretch)
        return map(self._packed, texts)


@functools.lru_cache(maxsize=2)
def _worker_encoder(lines: bytes) -> Encoder:
    return Encoder(Vocabulary.parse(lines))


@functools.lru_cache(maxsize=2)
def _worker_tokens(lines: bytes) -> dict[int, bytes]:
    return {i: t for t, i in parse_ranks(lines).items()}


def _slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose ``column`` holds about ``size`` bytes, or a single row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
    for start, end in pairwise([0, *edges.tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def rank_lines(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the 50k byte-level vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode(docs: DataFrame, rank_file: str | None = None, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Encode every whole text: (id, token_ids binary, n_tokens).

    ``token_ids`` holds little-endian unsigned 32-bit ids. A null text counts
    as empty and gives no ids. Other columns are not carried. The vocabulary
    (under 1 MB, fixed) is broadcast.
    """
    lines = docs.sparkSession.sparkContext.broadcast(rank_lines(rank_file))
    kind = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = _worker_encoder(lines.value).packed
        for batch in (part for whole in batches for part in _slices(whole, 1, SLICE_CHARS)):
            ids = list(packed([t or "" for t in batch.column(1).to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())],
                [id_col, "token_ids", "n_tokens"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind.simpleString()}, token_ids binary, n_tokens bigint")


def decode(encoded: DataFrame, rank_file: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """Turn ``token_ids`` back into bytes: (id, token_ids, n_tokens, decoded binary)."""
    lines = encoded.sparkSession.sparkContext.broadcast(rank_lines(rank_file))
    kind = encoded.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _worker_tokens(lines.value).__getitem__
        for batch in (part for whole in batches for part in _slices(whole, 1, SLICE_CHARS)):
            texts = [b"".join(map(token, np.frombuffer(x.as_py(), dtype="<u4").tolist())) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [id_col, "token_ids", "n_tokens", "decoded"])

    return encoded.select(id_col, "token_ids", "n_tokens").mapInArrow(
        run, f"`{id_col}` {kind.simpleString()}, token_ids binary, n_tokens bigint, decoded binary")
