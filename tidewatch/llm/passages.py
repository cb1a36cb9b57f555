"""Passages that repeat across documents, found by compact windows.

A document is read as its shingles of five words. Under one hash function, the
smallest hash of a stretch of shingles is its signature, and all stretches with
the same signature at the same place form one compact window: left end, place
of the smallest hash, right end. These are the nodes of the Cartesian tree over
the hashes; only windows that hold a stretch of the least length matter, and
the smallest hashes of all such stretches are their places.

A passage that two documents share puts the same signature into both. Windows
are grouped by signature together with the shingle a fixed distance to its left
or right; one of the two lies inside any passage of the least length, and keeps
lines that stand in very many documents from meeting. Words that were inserted
or deleted shift that distance, so edited passages meet by the two smallest
hashes of a stretch, wherever they stand, under several hash functions. In each
group, every document whose window overlaps widely enough is compared with the first
document of the group, on the texts. The first document keeps its copy.

That first document may hold only a part of what later ones share. So each
comparison also returns the stretches of the least length that reach beyond the
common part, as one hash each; those that several documents return are exact
repeats, and need no further comparison. Of the stretches that hold a good part
of the first document's text, it returns the smallest hashes of both ends too:
documents that share these are compared once more, again with the first of them,
which finds edited repeats where many earlier documents quote a part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.texts import Block, blocks, mix, shingles
from tidewatch.operators.materialize import materialize
from tidewatch.session import ship_package

SHINGLE_WORDS = 5
LEAST_WORDS = 50
#: Functions for edited passages. Of those just similar enough (two edits in 52 words), three find about 98 %.
HASH_FUNCTIONS = 3
#: Their stretches are shorter than the least passage by this much, as the other copy may lack some words.
_ROOM = 2 * SHINGLE_WORDS
LEAST_SIMILARITY = 0.75
#: Shared shingles this near belong to one passage: room for two edited words.
_GAP = 2 * SHINGLE_WORDS
#: Shingles at each end of a stretch. The smallest of both ends stand at least 40 words apart, so short quotes lack one.
_END = 6
#: A stretch with fewer shingles of the first document hardly owes its signature to it.
_QUOTED = 12
_LAST = (1 << 63) - 1
_TEXTS_AT_ONCE = 128
#: So many repeated stretches or documents or fewer (16 bytes each) are sent to every executor; more are joined.
MOST_SENT = 500_000


def _places(v: np.ndarray, edges: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest values of all stretches of ``width`` that lie in one text."""
    if len(v) < width:
        return np.zeros(0, np.int64)
    # The low bits of each value make room for its place.
    places = np.uint64((1 << max(24, len(v).bit_length())) - 1)
    m, step = (v & ~places) | np.arange(len(v), dtype=np.uint64), 1
    while 2 * step <= width:
        m = np.minimum(m[:-step], m[step:])
        step *= 2
    if step < width:
        m = np.minimum(m[:len(v) - width + 1], m[width - step:])
    inside = np.repeat(edges[1:], np.diff(edges))[:len(m)] >= np.arange(len(m)) + width
    return np.unique((m[inside] & places).astype(np.int64))


def compact_windows(v: np.ndarray, edges: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Left end, place of the smallest value and right end of each compact window that is wide enough.

    Only a smaller value bounds a window, and that value has a window as wide,
    so the tree is built on the chosen places alone.
    """
    at = _places(v, edges, width)
    text = np.searchsorted(edges, at, "right") - 1
    left, right = edges[text].copy(), edges[text + 1] - 1
    values, places, texts, open_ = v[at].tolist(), at.tolist(), text.tolist(), []
    for i, x in enumerate(values):
        if open_ and texts[open_[-1]] != texts[i]:
            open_.clear()
        while open_ and values[open_[-1]] > x:
            right[open_.pop()] = places[i] - 1
        if open_:
            left[i] = places[open_[-1]] + 1
        open_.append(i)
    return left, at, right


def smallest_pairs(v: np.ndarray, edges: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A key of the two smallest values of each stretch that lies in one text, and its text; equal neighbours once."""
    if len(v) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    none = np.uint64((1 << 64) - 1)

    def joined(a, b, c, d):
        return np.minimum(a, c), np.minimum(np.where(a == c, none, np.maximum(a, c)), np.minimum(b, d))

    low, second, step = v, np.full(len(v), none), 1
    while 2 * step <= width:
        low, second = joined(low[:-step], second[:-step], low[step:], second[step:])
        step *= 2
    if step < width:
        n = len(v) - width + 1
        low, second = joined(low[:n], second[:n], low[width - step:], second[width - step:])
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    inside = text[:len(low)] == text[width - 1:]
    key, text = (mix(low) ^ second)[inside], text[:len(low)][inside]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    return key[new], text[new]


def _window_batches(functions: int, width: int):
    def rows(key, ids, to_left, to_right):
        return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids), pa.array(to_left.astype(np.int16)),
                                           pa.array(to_right.astype(np.int16))], names=["signature", "id", "to_left", "to_right"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = (width - 1) // 2
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for b in blocks(batch.column(1)):
                h, edges = shingles(b.hashes(), b.bounds, SHINGLE_WORDS)
                left, at, right = compact_windows(mix(h + np.uint64(1)), edges, width)
                text = np.searchsorted(edges, at, "right") - 1
                for side in (-reach, reach):
                    near = at + side
                    ok = (near >= edges[text]) & (near < edges[text + 1])
                    key = mix(mix(h[at[ok]] + np.uint64(1)) ^ (h[near[ok]] + np.uint64(side > 0)))
                    yield rows(key, ids[b.first:][text[ok]], np.minimum(at - left, width)[ok], np.minimum(right - at, width)[ok])
                for f in range(functions):
                    key, text = smallest_pairs(mix(h + np.uint64(f + 2)), edges, max(2, width - _ROOM))
                    whole = np.full(len(key), width)
                    yield rows(key, ids[b.first:][text], whole, whole)
    return run


def _shingles_by_text(texts: pa.Array) -> Iterator[tuple[Block, int, np.ndarray]]:
    for b in blocks(texts):
        h, edges = shingles(b.hashes(), b.bounds, SHINGLE_WORDS)
        for i in range(len(b)):
            yield b, i, h[edges[i]:edges[i + 1]]


def shared_spans(own: np.ndarray, other: np.ndarray, least_words: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Word spans of one text whose shingles stand in the other one too, nearly all of them."""
    at = np.flatnonzero(np.isin(own, other))
    spans = []
    for run in np.split(at, np.flatnonzero(np.diff(at) > _GAP) + 1):
        if not len(run) or run[-1] - run[0] + SHINGLE_WORDS < least_words:
            continue
        whole = len(run) >= LEAST_SIMILARITY * (run[-1] - run[0] + 1)
        for part in [run] if whole else np.split(run, np.flatnonzero(np.diff(run) > 1) + 1):
            if part[-1] - part[0] + SHINGLE_WORDS >= least_words:
                spans.append((int(part[0]), int(part[-1]) + SHINGLE_WORDS))
    return spans


def stretch_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """One hash for each stretch of ``width`` shingles."""
    if len(h) < width:
        return np.zeros(0, np.uint64)
    m, step = h, 1
    while 2 * step <= width:
        m = mix(m[:-step]) ^ m[step:]
        step *= 2
    return mix(m[:len(h) - width + 1]) ^ m[width - step:] if step < width else m


def open_stretches(own: np.ndarray, other: np.ndarray, spans: list[tuple[int, int]], least_words: int) -> np.ndarray:
    """Starts of the stretches that meet the other text in a signature, but lie in none of the shared spans."""
    width = least_words - SHINGLE_WORDS + 1
    reach = (width - 1) // 2
    if len(own) < width or len(other) <= reach:
        return np.zeros(0, np.int64)
    mine, theirs = (mix(h[:len(h) - reach]) ^ h[reach:] for h in (own, other))
    met = np.concatenate([[0], np.cumsum(np.isin(mine, theirs))])
    left = met[width - reach:] > met[:len(met) - width + reach]
    for start, end in spans:
        left[start:end - least_words + 1] = False
    return np.flatnonzero(left)


def end_keys(own: np.ndarray, other: np.ndarray, spans: list[tuple[int, int]], least_words: int) -> np.ndarray:
    """Keys of both ends of the stretches that quote the other text, but lie in none of the shared spans."""
    width = least_words - SHINGLE_WORDS + 1
    if len(own) < width or width < 2 * _END:
        return np.zeros(0, np.uint64)
    quoted = np.concatenate([[0], np.cumsum(np.isin(own, other))])
    left = quoted[width:] - quoted[:-width] >= _QUOTED
    for start, end in spans:
        left[start:end - least_words + 1] = False
    at = np.flatnonzero(left)
    if not len(at):
        return np.zeros(0, np.uint64)
    least = np.lib.stride_tricks.sliding_window_view(mix(own + np.uint64(1)), _END).min(axis=1)
    return np.unique(mix(least[at]) ^ least[at + width - _END])


_FOUND = ("doc_id long, first_doc_id long, text_key long, start_word long, end_word long, start_byte long, end_byte long, "
          "stretch long, ends long")


def _span_batches(least_words: int, again: bool):
    names = [c.split()[0] for c in _FOUND.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part, rows, ends = batch.slice(at, _TEXTS_AT_ONCE), [], []
                pairs = zip(_shingles_by_text(part.column("text")), _shingles_by_text(part.column("first_text")))
                for r, ((b, i, own), (_, _, other)) in enumerate(pairs):
                    spans = shared_spans(own, other, least_words)
                    left = [] if again else open_stretches(own, other, spans, least_words)
                    if not again:
                        ends.append(end_keys(own, other, spans, least_words))
                    keys = stretch_hashes(own, least_words - SHINGLE_WORDS + 1)[left].view(np.int64) if len(left) else []
                    for start, end, key in [*((*s, None) for s in spans), *((int(s), int(s) + least_words, int(k)) for s, k in zip(left, keys))]:
                        w = b.bounds[i]
                        rows.append((r, start, end, int(b.starts[w + start] - b.offsets[i]), int(b.ends[w + end - 1] - b.offsets[i]), key))
                if rows:
                    r, *spans = (pa.array(x, pa.int64()) for x in zip(*rows))
                    yield pa.RecordBatch.from_arrays([part.column("id").take(r), part.column("first_id").take(r),
                                                      part.column("text_key").take(r), *spans, pa.nulls(len(r), pa.int64())], names=names)
                keys = np.concatenate(ends) if ends else ends
                if len(keys):
                    ids = part.column("id").take(pa.array(np.repeat(np.arange(len(ends)), [len(e) for e in ends])))
                    yield pa.RecordBatch.from_arrays([ids, *[pa.nulls(len(keys), pa.int64())] * 7, pa.array(keys.view(np.int64))], names=names)
    return run


def _with_first(found: DataFrame, key: str) -> DataFrame:
    """Rows whose key an earlier document has returned too, with the first such document as ``first``."""
    # Few keys repeat. They are found by key and document alone, so that the places of all others stay where they are.
    first = materialize(found.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                        .where("first < last").select(key, "first"), f"passage_{key}")
    first = F.broadcast(first) if first.count() <= MOST_SENT else first.hint("merge")
    return found.join(first, key).where("doc_id != first")


def _among_later(stretches: DataFrame) -> DataFrame:
    """Passages made of the stretches that an earlier document has returned too."""
    text = ["doc_id", "first_doc_id", "text_key"]
    again = (_with_first(stretches, "stretch").withColumn("first_doc_id", F.col("first"))
             .select(*text, "start_word", "end_word", "start_byte", "end_byte").distinct())
    # Stretches that start at consecutive words are one passage.
    return (again.withColumn("run", F.col("start_word") - F.row_number().over(Window.partitionBy(*text).orderBy("start_word")))
            .groupBy(*text, "run").agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"),
                                       F.min("start_byte").alias("start_byte"), F.max("end_byte").alias("end_byte")).drop("run"))


def _compared(pairs: DataFrame, texts: DataFrame, least_words: int, again: bool = False) -> DataFrame:
    """What the texts of each pair share and, the first time, keys of what may be shared with others."""
    earlier = texts.select(F.col("id").alias("first_id"), F.col("text").alias("first_text"))
    # The pairs grow with the corpus, so they are never broadcast.
    both = (pairs.join(earlier.hint("merge"), "first_id").join(texts.hint("merge"), "id")
            .select("id", "first_id", F.xxhash64("text").alias("text_key"), "text", "first_text"))
    return materialize(both.mapInArrow(_span_batches(least_words, again), _FOUND), "passage_found")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per passage of a document that an earlier document (smaller ``doc_id``) has too.

    Columns: ``doc_id``, ``first_doc_id`` (the earlier document), ``text_key``
    (xxhash64 of the text), the passage in words (``start_word`` to before
    ``end_word``) and in bytes of the UTF-8 text (``start_byte``, ``end_byte``).
    Passages have at least ``least_words`` words, and at least three quarters of
    their shingles stand in the earlier document. A null or short text has none.
    A row without ``doc_id`` counts as the last document, and its ``doc_id``
    stays null. Rows with the same id are never compared with each other.
    Other columns are ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"), "text")
    windows = texts.mapInArrow(_window_batches(HASH_FUNCTIONS, least_words - SHINGLE_WORDS + 1),
                               "signature long, id long, to_left short, to_right short")
    # One exchange serves the groups and their members.
    group = Window.partitionBy("signature")
    pairs = materialize(windows.select("id", "to_left", "to_right", F.min("id").over(group).alias("first_id"),
                                       F.max("to_left").over(group).alias("l"), F.max("to_right").over(group).alias("r"))
                        .where("id != first_id").where(
        F.least("to_left", "l") + F.least("to_right", "r") + 1 >= least_words - SHINGLE_WORDS + 1)
        .select("id", "first_id").distinct(), "passage_pairs")
    found = _compared(pairs, texts, least_words)
    quoted = _with_first(found.where("ends is not null").select("doc_id", "ends"), "ends")
    others = materialize(quoted.select(F.col("doc_id").alias("id"), F.col("first").alias("first_id")).distinct()
                         .join(pairs, ["id", "first_id"], "left_anti"), "passage_pairs")
    passages = found.where("start_word is not null and stretch is null").unionByName(_compared(others, texts, least_words, again=True))
    return (passages.drop("stretch", "ends").unionByName(_among_later(found.where("stretch is not null")))
            .distinct().withColumn("doc_id", F.when(F.col("doc_id") != _LAST, F.col("doc_id"))))


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    data, out, at = text.encode(), [], 0
    for start, end in sorted(spans):
        if start > at:
            out.append(data[at:start])
        at = max(at, end)
    return b"".join([*out, data[at:]]).decode().strip()


def _cut_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [_without(t, [(s["start_byte"], s["end_byte"]) for s in spans])
                 for t, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "left"])


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents without the passages that an earlier document has.

    Columns stay as they are, but for ``text`` and, where there is one,
    ``n_chars``. A document of which nothing is left is dropped.
    """
    spans = materialize(repeated_passages(docs, least_words).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start_byte", "end_byte")).alias("spans")), "passage_spans")
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    # Texts without repeats, which are most, stay where they are as long as the list of the others is short.
    listed = spans.select("doc_id", "text_key")
    listed = F.broadcast(listed) if listed.count() <= MOST_SENT else listed
    cut = (keyed.join(listed, same, "left_semi").join(spans, same).select("row", F.col("row.text").alias("text"), "spans")
           .mapInArrow(_cut_batches, f"row {keyed.schema['row'].dataType.simpleString()}, left string").where("left != ''"))
    changed = cut.select(*[
        F.col("left").alias(c) if c == "text" else F.length("left").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
        else F.col("row")[c].alias(c) for c in docs.columns])
    return keyed.join(listed, same, "left_anti").select("row.*").unionByName(changed)
