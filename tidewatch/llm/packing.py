"""Pack tokenised documents into sequences of a fixed capacity.

Where a piece goes depends on its length alone, so the packing is worked out on
the number of pieces of each length: a table of at most ``capacity`` rows,
however large the corpus. Pieces longer than a third of the capacity fit at
most twice in a sequence; the longest left is matched with the longest that
fits beside it. Smaller pieces then go where they leave the least room. The
outcome is a list of runs (pieces ranked so and so of this length go into these
sequences at this place), by which every piece finds its own position from its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.materialize import materialize
from tidewatch.session import ship_package

CAPACITY = 2048
#: Ranks among pieces of one length are counted in so many groups, which tasks sort apart.
RANK_GROUPS = 512
#: Pieces of text whose ids a Python worker remembers at most.
MOST_KNOWN = 600_000
_TEXTS_AT_ONCE = 128
_WORDS_A_LINE = 400
_MARKS = ".,;:!?"
_known: dict[str, dict[str, bytes]] = {}


def _loaded(tokenizer_path: str) -> tuple:
    """The tokenizer, whether it reads A-Z as a-z, and for each id whether it ends a word (None if the vocabulary does not tell)."""
    if tokenizer_path not in _tokenizers:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        suffix, last = getattr(tokenizer.model, "end_of_word_suffix", None), None
        if suffix:
            vocabulary = tokenizer.get_vocab()
            last = np.zeros(max(vocabulary.values()) + 1, bool)
            last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        upper, lower = (tokenizer.encode(" ".join(s), add_special_tokens=False).ids for s in (ascii_uppercase, ascii_lowercase))
        _tokenizers[tokenizer_path] = tokenizer, upper == lower, last
    return _tokenizers[tokenizer_path]


def _lowered(text: str) -> str:
    """The text with a-z for A-Z, unless an accent then joins a small letter that it does not join to a capital."""
    lowered = text.encode().lower().decode()
    return lowered if is_normalized("NFC", lowered) else text


def _encoded(words: list[str], tokenizer_path: str) -> Iterator[bytes]:
    tokenizer, _, _ = _loaded(tokenizer_path)
    return (array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False))


def _encoded_letters(words: list[str], tokenizer_path: str) -> Iterator[bytes]:
    """Ids of words of letters alone: many are encoded as one line and told apart by the ids that end a word."""
    tokenizer, _, last = _loaded(tokenizer_path)
    if last is not None and words:
        lines = [" ".join(words[i:i + _WORDS_A_LINE]) for i in range(0, len(words), _WORDS_A_LINE)]
        ids = np.concatenate([np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
        ends = np.flatnonzero(last[ids]) + 1
        # Each word has at least one such id, so with equal numbers each has exactly one.
        if len(ends) == len(words):
            packed = ids.tobytes()
            return (packed[a:b] for a, b in pairwise([0, *(4 * ends).tolist()]))
    return _encoded(words, tokenizer_path)


def token_ids(texts: list[str], tokenizer_path: str) -> list[bytes]:
    """Ids of each text as little-endian unsigned 32-bit values.

    The tokenizer never joins characters across a space or line feed, nor a
    letter with the marks that end a sentence. So each run between spaces is
    encoded once without such marks, and remembered.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    known = _known.setdefault(tokenizer_path, {})
    if _loaded(tokenizer_path)[1]:
        texts = map(_lowered, texts)
    runs = [t.replace("\n", " ").split(" ") for t in texts]
    every = set().union(*runs)
    new = every.difference(known)
    if len(known) + len(new) > MOST_KNOWN:
        known.clear()
        new = every
    if new:
        stems = {w: stem for w in new if w[-1:] in _MARKS and (stem := w.rstrip(_MARKS))[-1:].isalpha() and stem[-1].isascii()}
        encode = new.difference(stems).union(stems.values(), {w[len(stem):] for w, stem in stems.items()}).difference(known)
        letters = [w for w in encode if w.isalpha()]
        others = [w for w in encode if not w.isalpha()]
        known.update(zip(letters, _encoded_letters(letters, tokenizer_path)))
        known.update(zip(others, _encoded(others, tokenizer_path)))
        known.update([(w, known[stem] + known[w[len(stem):]]) for w, stem in stems.items()])
    return [b"".join(map(known.__getitem__, r)) for r in runs]


_tokenizers: dict = {}


def _piece_batches(tokenizer_path: str, capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                rows = []
                for i, ids in enumerate(token_ids([t or "" for t in part.column(1).to_pylist()], tokenizer_path)):
                    ids += b"\0\0\0\0"
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[start:start + 4 * capacity]
                        rows.append((i, k, start // 4, len(piece) // 4, zlib.crc32(piece)))
                own, *rest = map(pa.array, zip(*rows))
                yield pa.RecordBatch.from_arrays([part.column(0).take(own), rest[0].cast(pa.int32()), *rest[1:]],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Runs of pieces: length, first rank, first sequence, pieces per sequence, place of the first.

    ``counts`` has the number of pieces of each length. Rows are sorted by length and rank.
    """
    left = [counts.get(n, 0) for n in range(capacity + 1)]
    taken = [0] * (capacity + 1)
    runs: list[tuple[int, int, int, int, int]] = []
    open_by_room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # first sequence, how many
    sequences = 0

    def put(length: int, n: int, first: int, each: int, place: int) -> None:
        runs.append((length, taken[length], first, each, place))
        taken[length] += n
        left[length] -= n

    least_large = capacity // 3 + 1
    for long in range(capacity, least_large - 1, -1):
        other = min(long, capacity - long)
        while left[long]:
            while other >= least_large and left[other] < 1 + (other == long):
                other -= 1
            if other < least_large:
                n, room = left[long], capacity - long
                put(long, n, sequences, 1, 0)
            else:
                n, room = left[long] // 2 if other == long else min(left[long], left[other]), capacity - long - other
                put(long, n, sequences, 1, 0)
                put(other, n, sequences, 1, long)
            open_by_room[room].append((sequences, n))
            sequences += n
    for short in range(least_large - 1, 0, -1):
        for room in range(short, capacity + 1):
            while left[short] and open_by_room[room]:
                first, n = open_by_room[room].pop()
                each = min(room // short, left[short])
                full = min(n, left[short] // each)
                put(short, full * each, first, each, capacity - room)
                open_by_room[room - each * short].append((first, full))
                if full < n:
                    open_by_room[room].append((first + full, n - full))
        while left[short]:
            each = min(capacity // short, left[short])
            n = left[short] // each
            put(short, n * each, sequences, each, 0)
            open_by_room[capacity - each * short].append((sequences, n))
            sequences += n
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _placed_batches(runs: np.ndarray):
    keys = (runs[:, 0] << 48) + runs[:, 1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, start, first, each, place = runs[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            n = rank - start
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first + n // each), pa.array(place + n % each * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document with its place in a sequence.

    A document is its token ids and a closing id 0. Longer ones are cut into
    pieces of ``capacity`` ids, the last of which may be shorter. Columns:
    ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. A null text counts
    as empty and gives one piece of length 1; repeated rows and null ids are
    packed like any other; other columns are ignored; an empty table gives an
    empty result.
    """
    ship_package(docs.sparkSession)
    pieces = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _piece_batches(tokenizer_path, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long")
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_GROUPS)).cast("int")), "pack_pieces")
    groups = materialize(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "pack_counts")
    counts = {r.length: r.n for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # a row per length
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = (pieces.withColumn("within", within).join(groups.select("length", "part", before.alias("before")), ["length", "part"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("within")).alias("rank")))
    return ranked.mapInArrow(_placed_batches(plan_sequences(counts, capacity)),
                             "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
