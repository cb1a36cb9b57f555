"""Word and shingle hashes of whole texts, computed on Arrow buffers with numpy.

Texts are handled in blocks of about a megabyte, so the memory of a task does
not depend on how many rows Spark hands over at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 4096

_BYTES = np.arange(256)
#: A-Z become a-z; every other byte stays.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
WHITE_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: ASCII characters that are neither letters nor digits, white space included.
NON_WORD = (_BYTES < 128) & ~np.isin(_BYTES, [*range(48, 58), *range(65, 91), *range(97, 123)])

_BASE = 0x9E3779B97F4A7C15
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(sign: int, n: int) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse modulo 2**64."""
    if len(_powers[sign]) < n:
        step = np.full(max(n, BLOCK_BYTES), _BASE if sign > 0 else pow(_BASE, -1, 1 << 64), np.uint64)
        step[0] = 1
        _powers[sign] = np.cumprod(step)
    return _powers[sign][:n]


class Block:
    """The words of some consecutive texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are those from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets
        low = LOWER[data]
        inside = ~separators[low]
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[low] * _power(1, len(data)), out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        inverse = _power(-1, len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[self.starts]) * inverse[self.starts])


def blocks(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Iterator[Block]:
    """Cut a column of texts (null counts as empty) into blocks of words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, row + 1), row + BLOCK_ROWS, len(texts))
        yield Block(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row], separators)
        row = last


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in each text, and their bounds by text.

    A text with fewer words, but at least one, has its whole sequence as one shingle.
    """
    n = np.diff(bounds)
    out = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    edges = np.concatenate([[0], np.cumsum(out)])
    at = np.arange(edges[-1]) + np.repeat(bounds[:-1] - edges[:-1], out)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    h = np.zeros(len(at), np.uint64)
    for j in range(size):
        h = h * np.uint64(_BASE) + padded[at + j]
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        own = np.zeros(len(short), np.uint64)
        for j in range(size - 1):
            own = np.where(j < n[short], own * np.uint64(_BASE) + padded[bounds[short] + j], own)
        h[edges[short]] = own
    return mix(h), edges


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order (52-bit values), and the text of each."""
    h, edges = shingles(block.hashes(), block.bounds, size)
    rows = np.repeat(np.arange(len(block), dtype=np.uint64), np.diff(edges))
    keys = np.sort((rows << np.uint64(52)) | (h >> np.uint64(12)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys & np.uint64((1 << 52) - 1), (keys >> np.uint64(52)).astype(np.int64)
