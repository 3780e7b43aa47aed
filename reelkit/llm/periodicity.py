"""Runs of words that repeat with a period, found by longest common extensions at a grid of places.

How far two places of a text agree is a longest common extension (LCE). Only
suffixes at the positions of a difference cover are sorted: any two places
reach such positions together after comparing a few words, and from there the
smallest common prefix between two neighbours in sorted order, looked up in a
sparse table, gives the rest.

A run of period p holds two places p apart on any grid of step p, so for each
period the extensions at the grid's places find every run: harmonically fewer
places the longer the period, n log n in all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every difference modulo MODULUS lies between two members of COVER.
MODULUS, COVER = 7, (0, 1, 3)
MIN_WORDS = 12
#: Texts are taken together up to so many words, and grid places up to so many at a time.
GROUP_WORDS, PLACES = 1 << 16, 1 << 21

#: _SHIFT[a, b]: words from places a and b (modulo MODULUS) to the next two sampled places.
_SHIFT = np.array([[next(d for d in range(MODULUS) if {(a + d) % MODULUS, (b + d) % MODULUS} <= set(COVER))
                    for b in range(MODULUS)] for a in range(MODULUS)])


def _names(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


class Extensions:
    """Longest common extensions between places of a sequence of integers from 0."""

    def __init__(self, sequence: np.ndarray):
        n = self.n = len(sequence)
        self.values = np.concatenate([sequence + 1, np.zeros(2 * MODULUS, np.int64)])
        places = np.flatnonzero(np.isin(np.arange(n + 1) % MODULUS, COVER))
        at = np.full(n + 1, -1)
        at[places] = np.arange(len(places))
        levels = [self._blocks(places)]
        while levels[-1].max() + 1 < len(places):  # double the compared length until all suffixes differ
            rank, later = levels[-1], places + (MODULUS << len(levels) - 1)
            following = np.where(later <= n, rank[at[np.minimum(later, n)]] + 1, 0)
            levels.append(_names(rank * (len(places) + 1) + following))
        order = np.argsort(levels[-1])
        self.rank = np.zeros(n + 1, np.int64)
        self.rank[places] = levels[-1]
        common = self._common(places[order[:-1]], places[order[1:]], levels, at)
        self.least = [common.astype(np.int32)]
        while 2 << len(self.least) - 1 <= len(common):
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _blocks(self, places: np.ndarray) -> np.ndarray:
        """Ranks of the first MODULUS words at each place."""
        base = int(self.values.max()) + 1
        keys, size = self.values[places], base
        for k in range(1, MODULUS):
            if size * base >= 1 << 62:
                keys = _names(keys)
                size = int(keys.max()) + 1
            keys, size = keys * base + self.values[places + k], size * base
        return _names(keys)

    def _common(self, a: np.ndarray, b: np.ndarray, levels: list[np.ndarray], at: np.ndarray) -> np.ndarray:
        """Common prefixes of suffixes next to each other in sorted order, by halving the compared length."""
        found = np.zeros(len(a), np.int64)
        for k in reversed(range(len(levels))):
            x, y = a + found, b + found
            found += np.where(levels[k][at[x]] == levels[k][at[y]], MODULUS << k, 0)
        same = np.ones(len(a), bool)
        for _ in range(MODULUS):
            same &= self.values[a + found] == self.values[b + found]
            found += same
        return found

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from each place in ``a`` equal those from the other place in ``b``."""
        shift = _SHIFT[a % MODULUS, b % MODULUS]
        found, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(MODULUS):
            going = going[shift[going] > k]
            going = going[self.values[a[going] + k] == self.values[b[going] + k]]
            found[going] += 1
        synced = np.flatnonzero(found == shift)
        x, y = self.rank[a[synced] + shift[synced]], self.rank[b[synced] + shift[synced]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            of = level == k
            found[synced[of]] += np.minimum(self.least[k][low[of]], self.least[k][high[of] - (1 << k)])
        return found


def runs(sequence: np.ndarray, sizes: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of several texts that lie one after the other in ``sequence`` and share no value.

    ``sizes`` are the texts' lengths. Returns rows (start, length, period),
    by start, then period. A run has its smallest period, at least twice that
    and ``min_words`` words, and no neighbouring word extends it.
    """
    forward, backward = Extensions(sequence), Extensions(sequence[::-1])
    periods = sizes // 2
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = np.maximum(period, min_words - period)
    first = (np.cumsum(sizes) - sizes)[text]
    places = (sizes[text] - period - 1) // step + 1
    ends = np.cumsum(places)
    found, k = [np.zeros((0, 3), np.int64)], 0
    while k < len(text):
        done = int(ends[k - 1]) if k else 0
        to = max(k + 1, int(np.searchsorted(ends, done + PLACES, "right")))
        of = np.repeat(np.arange(k, to), places[k:to])
        a = first[of] + (np.arange(len(of)) + done - (ends - places)[of]) * step[of]
        same = sequence[a] == sequence[a + period[of]]
        a, of, k = a[same], of[same], to
        b = a + period[of]
        before = backward.common(len(sequence) - a, len(sequence) - b)
        a, b, of, before = (x[before < step[of]] for x in (a, b, of, before))  # else an earlier place has found it
        length = period[of] + before + forward.common(a, b)
        long = length >= np.maximum(min_words, 2 * period[of])
        found.append(np.stack([(a - before)[long], length[long], period[of][long]], axis=1))
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    smallest = np.ones(len(rows), bool)  # a multiple of a run's period finds the same words again
    smallest[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    rows = rows[smallest]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _collapsed(words: list[bytes], found: np.ndarray) -> bytes:
    """The text without the repeats: of each run only the first period stays, unless another run repeats it."""
    if not len(found):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def _groups(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    group, held = [], 0
    for words in texts:
        if group and held + len(words) > GROUP_WORDS:
            yield group
            group, held = [], 0
        group.append(words)
        held += len(words)
    yield group


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id") -> DataFrame:
    """Every row's periodic runs and its text without the repeats: (id, runs, collapsed).

    Words are separated by ASCII white space and numbered from 0. ``runs`` is
    an array of (start, length, period) by start, then period; ``collapsed``
    joins the words that no run repeats by one space. A null text counts as
    empty: no runs and an empty string. Rows with null or repeated ids each
    give a row; other columns are not carried.
    """
    span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, spans, collapsed = [0], [], []
            for group in _groups([(t.as_py() or b"").split() for t in batch.column(1)]):
                number, values = count(), []
                for words in group:  # new numbers for each text, so that texts share none
                    values += map(defaultdict(number.__next__).__getitem__, words)
                sizes = np.array([len(words) for words in group], np.int64)
                found = runs(np.array(values, np.int64), sizes, min_words)
                starts = np.cumsum(sizes) - sizes
                cuts = np.searchsorted(found[:, 0], np.append(starts, len(values)))
                for words, start, a, b in zip(group, starts, cuts, cuts[1:]):
                    own = found[a:b] - (start, 0, 0)
                    spans.append(own)
                    offsets.append(offsets[-1] + len(own))
                    collapsed.append(_collapsed(words, own))
            columns = np.concatenate(spans).T if spans else np.zeros((3, 0), np.int64)
            flat = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(span))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], [id_col, "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"`{id_col}` {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
