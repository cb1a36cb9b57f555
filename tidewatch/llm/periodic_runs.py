"""Runs of words that repeat periodically, such as a sentence generated over and over.

A run with period q keeps, word for word, what stood q words before. Every run
of twice its period or more holds two neighbouring points of the grid with that
spacing, and they carry the same word. So for each spacing only those pairs of
grid points are looked at; summed over all spacings, the grids have n log n points.

From such a pair the run is extended to both sides by the longest common
extension of two places. For this, suffixes are sorted only at the places of a
difference cover: modulo its length, any two places are at most that length from
two covered ones at the same distance. So a few words are compared one by one, and
the rest is the least common prefix between two sorted suffixes, found in a table of
minima over stretches of powers of two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewatch.session import ship_package

LEAST_WORDS = 12
#: Differences of the cover's members make every number modulo its length.
COVER, COVER_LENGTH = (0, 1, 3, 9), 13
#: For places a and b modulo the length: words to the next two that are both covered.
_SHIFT = np.array([[next(d for d in range(COVER_LENGTH) if (a + d) % COVER_LENGTH in COVER and (b + d) % COVER_LENGTH in COVER)
                    for b in range(COVER_LENGTH)] for a in range(COVER_LENGTH)])
BLOCK_WORDS, _PAIRS_AT_ONCE = 1 << 17, 1 << 18


class CommonExtensions:
    """Longest common extensions to the right of places in ``words`` (small numbers)."""

    def __init__(self, words: np.ndarray):
        # What lies behind the end differs from everything, so no two suffixes are equal.
        self.words = np.concatenate([words, int(words.max()) + 1 + np.arange(2 * COVER_LENGTH)])
        at = np.flatnonzero(np.isin(np.arange(len(words) + COVER_LENGTH) % COVER_LENGTH, COVER))
        place = np.full(len(self.words), len(at))
        place[at] = np.arange(len(at))
        # Rank by the first words, several of them in each key, then by twice as many words each time.
        bits = int(self.words.max()).bit_length()
        keys = [np.zeros(len(at), np.int64)]
        for k in range(COVER_LENGTH):
            if k and k % (62 // bits) == 0:
                keys.append(np.zeros(len(at), np.int64))
            keys[-1] = keys[-1] << bits | self.words[at + k]
        order = np.lexsort(keys[::-1])
        new = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
        ranks, length = [self._ranks(order, new)], COVER_LENGTH
        while ranks[-1][order[-1]] < len(at) - 1:
            later = place[np.minimum(at + length, len(self.words) - 1)]
            key = ranks[-1][:-1] * (len(at) + 1) + ranks[-1][later] + 1
            order = np.argsort(key, kind="stable")
            ranks.append(self._ranks(order, np.diff(key[order]) > 0))
            length *= 2
        self.rank = np.full(len(self.words), -1)
        self.rank[at] = ranks[-1][:-1]
        # Common prefixes of neighbours in the order: by the ranks, largest first, then word by word.
        a, b = at[order[:-1]], at[order[1:]]
        start = a
        for r in reversed(ranks):
            same = r[place[a]] == r[place[b]]
            a, b = a + length * same, b + length * same
            length //= 2
        self.minima = [a - start + self._by_word(a, b, np.full(len(a), COVER_LENGTH))]
        while len(self.minima[-1]) > 1 << len(self.minima) - 1:
            m, step = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(m[:-step], m[step:]))

    @staticmethod
    def _ranks(order: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Rank by place, and -1 for what lies behind the end."""
        ranks = np.full(len(order) + 1, -1)
        ranks[order] = np.concatenate([[0], np.cumsum(new)])
        return ranks

    def _by_word(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many of the next ``most`` words are equal."""
        n, open_ = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        while len(open_):
            open_ = open_[self.words[a[open_] + n[open_]] == self.words[b[open_] + n[open_]]]
            n[open_] += 1
            open_ = open_[n[open_] < most[open_]]
        return n

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        shift = _SHIFT[a % COVER_LENGTH, b % COVER_LENGTH]
        n = self._by_word(a, b, shift)
        far = np.flatnonzero(n == shift)
        x, y = self.rank[a[far] + n[far]], self.rank[b[far] + n[far]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            n[far[at]] += np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        return n


def _grid_pairs(words: np.ndarray, text: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places ``i`` and spacings ``p`` with the same word at ``i`` and ``i + p``, whose neighbours match too."""
    def checked(found: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
        i, p = np.concatenate([x for x, _ in found]), np.repeat([p for _, p in found], [len(x) for x, _ in found])
        inside = text[i] == text[i + p]
        i, p = i[inside], p[inside]
        # A run has at least six matching places in a row, so three of them are before or behind any one.
        sides = [np.all([words.take(i + k, mode="clip") == words.take(i + p + k, mode="clip") for k in side], axis=0)
                 for side in ((1, 2, 3), (-1, -2, -3))]
        near = sides[0] | sides[1]
        return i[near], p[near]

    found, size = [], 0
    for p in range(1, longest // 2 + 1):
        grid = words[::p]
        at = np.flatnonzero(grid[1:] == grid[:-1])
        if len(at):
            found.append((at * p, p))
            size += len(at)
        if size > _PAIRS_AT_ONCE:
            yield checked(found)
            found, size = [], 0
    if found:
        yield checked(found)


def _joined(texts: list[np.ndarray], numbers: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, a number of its own before and behind each, and the text of each place."""
    parts = [np.array([numbers])]
    for i, t in enumerate(texts):
        parts += [t, np.array([numbers + i + 1])]
    return np.concatenate(parts), np.repeat(np.arange(len(texts) + 1), [len(t) + 1 for t in texts] + [1])


def find_runs(texts: list[np.ndarray], least: int = LEAST_WORDS) -> list[np.ndarray]:
    """Start, length and period of all runs of each text, given as numbers that stand for its words."""
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    longest = max(map(len, texts), default=0)
    if longest < least:
        return out
    numbers = max(int(t.max()) for t in texts if len(t)) + 1
    words, text = _joined(texts, numbers)
    some = np.zeros(len(texts) + 1, bool)
    for i, _ in _grid_pairs(words, text, longest):
        some[text[i]] = True
    chosen = np.flatnonzero(some[:-1])
    if not len(chosen):
        return out
    words, text = _joined([texts[i] for i in chosen], numbers)
    starts = np.searchsorted(text, np.arange(len(chosen) + 1)) + 1
    ahead, back, last = CommonExtensions(words), CommonExtensions(words[::-1]), len(words) - 1
    found = np.zeros((0, 3), np.int64)
    for i, p in _grid_pairs(words, text, max(len(texts[i]) for i in chosen)):
        before, behind = back(last - (i - 1), last - (i + p - 1)), ahead(i, i + p)
        runs = np.stack([i - before, before + behind + p, p], axis=1)
        found = np.concatenate([found, runs[runs[:, 1] >= np.maximum(least, 2 * p)]])
        # The same stretch is found again by multiples of its period; the least one comes first.
        found = found[np.lexsort(found.T[[2, 1, 0]])]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        found = found[new]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    edges = np.searchsorted(found[:, 0], starts)
    for k, i in enumerate(chosen):
        out[i] = found[edges[k]:edges[k + 1]] - [starts[k], 0, 0]
    return out


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats."""
    if not len(runs):
        return words
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]


def _run_batches(least: int):
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def packed(ids: pa.Array, texts: list[list[bytes]], numbers: list[np.ndarray]) -> pa.RecordBatch:
        runs = find_runs(numbers, least)
        table = np.concatenate(runs)
        edges = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(edges), pa.StructArray.from_arrays([pa.array(c) for c in table.T], fields=list(run)))
        return pa.RecordBatch.from_arrays([ids, pa.array([len(t) for t in texts], pa.int64()), lists, pa.array(
            [b" ".join(collapse(t, r)) for t, r in zip(texts, runs)], pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])

    def run_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, texts, numbers, known = 0, 0, [], [], _numbering()
            for i, text in enumerate(batch.column(1)):
                texts.append((text.as_py() or "").encode().split())  # at ASCII white space only, as these are bytes
                numbers.append(np.fromiter(map(known.__getitem__, texts[-1]), np.int64, len(texts[-1])))
                size += len(texts[-1])
                if size >= BLOCK_WORDS or i == batch.num_rows - 1:
                    yield packed(batch.column(0).slice(first, len(texts)), texts, numbers)
                    first, size, texts, numbers, known = i + 1, 0, [], [], _numbering()
    return run_all


def _numbering() -> defaultdict:
    known = defaultdict()
    known.default_factory = known.__len__
    return known


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of each document.

    Words are what stands between ASCII white space, and equal byte for byte. A
    run is a stretch of words with a least period q that has at least
    ``least_words`` words and twice q, and that neither neighbour continues.
    ``runs`` has ``start`` (number of its first word, from 0), ``length`` and
    ``period``, by start and period. ``collapsed`` is the text without the words
    that stand in a run behind its first q, joined by single spaces.
    A null text counts as empty. Repeated rows and null ids are treated like any
    other; other columns are ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _run_batches(least_words), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
        "runs array<struct<start:long,length:long,period:long>>, collapsed string")
