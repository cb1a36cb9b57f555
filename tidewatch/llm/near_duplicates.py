"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document's set holds its distinct word shingles. Its sketch has a fixed
number of coordinates. Round after round, every shingle is hashed to one
coordinate and leaves its hash there if that is the smallest of the round; a
later round only fills coordinates that are still empty, and after as many
rounds as there are coordinates each is filled in turn, so none stays empty.
Two sketches agree in a coordinate with a probability equal to the Jaccard
similarity of the sets.

Documents with equal sets are one class from the start. Classes that agree in
all coordinates of a band are compared on their full sets: first each with the
class in the middle of its band, so that a large group costs few comparisons
per member, then those that the first links left in different components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.texts import blocks, mix, shingle_sets
from tidewatch.operators.components import connected_components
from tidewatch.operators.materialize import materialize
from tidewatch.session import ship_package

SHINGLE_WORDS = 5
#: With 32 bands of 4, a pair at similarity 0.75 shares no band with probability 5e-6.
COORDINATES, BAND = 128, 4
#: Sketches of pairs at 0.75 differ in 16 of 128 low bits on average; 35 is five standard deviations more.
MOST_BITS = 35
_LAST = (1 << 63) - 1
#: So many ids or fewer (8 bytes each) are sent to every executor; more are joined.
MOST_SENT = 500_000


def sketch(values: np.ndarray, rows: np.ndarray, n: int, coordinates: int = COORDINATES) -> np.ndarray:
    """Sketches of ``n`` sets, given as values and the set that each belongs to."""
    empty = np.uint64((1 << 64) - 1)
    out = np.full(n * coordinates, empty)
    some = np.bincount(rows, minlength=n) > 0
    for i in range(2 * coordinates):
        h = mix(values + np.uint64((i + 1) * 0xD1342543DE82EF95 % (1 << 64)))
        place = (h % np.uint64(coordinates)).astype(np.int64) if i < coordinates else i - coordinates
        np.minimum.at(out, rows * coordinates + place, (h >> np.uint64(9)) | np.uint64(i << 55))
        unfilled = some & (out.reshape(n, coordinates) == empty).any(axis=1)
        if not unfilled.any():
            break
        left = unfilled[rows]
        values, rows = values[left], rows[left]
    return out.reshape(n, coordinates)


def _sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in blocks(batch.column(1)):
            values, rows = shingle_sets(b, SHINGLE_WORDS)
            n = len(b)
            sizes = np.bincount(rows, minlength=n)
            key = np.zeros(n, np.uint64)
            np.add.at(key, rows, mix(values))
            s = sketch(values, rows, n)
            low = np.packbits((mix(s) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
            bands = np.full((n, COORDINATES // BAND), 7, np.uint64) + np.arange(COORDINATES // BAND, dtype=np.uint64)
            for j in range(BAND):
                bands = mix(bands + s[:, j::BAND])
            some = sizes > 0
            lengths = np.where(some, bands.shape[1], 0)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(b.first, n), batch.column(2).slice(b.first, n), pa.array(sizes), pa.array(mix(key).view(np.int64)),
                pa.array(low[:, 0]), pa.array(low[:, 1]),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)),
                                         pa.array(bands[some].ravel().view(np.int64)))],
                names=["doc_id", "text_key", "n_shingles", "set_key", "low0", "low1", "bands"])


def _set_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in blocks(batch.column(1)):
            values, rows = shingle_sets(b, SHINGLE_WORDS)
            key = np.zeros(len(b), np.uint64)
            np.add.at(key, rows, mix(values))
            edges = np.searchsorted(rows, np.arange(len(b) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(b.first, len(b)), pa.array(mix(key).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(edges), pa.array(values.view(np.int64)))],
                names=["id", "set_key", "shingles"])


def _alike(a: str, b: str) -> Column:
    return sum(F.bit_count(F.col(f"{a}.low{i}").bitwiseXOR(F.col(f"{b}.low{i}"))) for i in (0, 1)) <= MOST_BITS


def _similar(a: str, b: str, percent: int) -> Column:
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= percent * (F.size(a) + F.size(b) - common)


def _sets(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Full shingle sets of the classes in column ``node``."""
    wanted = materialize(nodes.select(F.col("node.id").alias("id")).distinct(), "near_wanted")
    wanted = F.broadcast(wanted) if wanted.count() <= MOST_SENT else wanted.hint("merge")
    return materialize(texts.join(wanted, "id").mapInArrow(_set_batches, "id long, set_key long, shingles array<long>")
                       .select(F.struct("id", "set_key").alias("node"), "shingles").dropDuplicates(["node"]), "near_sets")


def _across(classes: DataFrame, percent: int) -> DataFrame:
    """Links between classes (``band``, ``x``, component ``c``, ``shingles``) of one band and different components."""
    others = classes.select(F.col("band").alias("band2"), F.col("x").alias("y"), F.col("c").alias("d"), F.col("shingles").alias("others"))
    return (classes.join(others.hint("merge"), (F.col("band") == F.col("band2")) & (F.col("c") < F.col("d")) & _alike("x", "y")
                         & _similar("shingles", "others", percent))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key``.

    Documents are linked when their sets of shingles (runs of five words,
    ASCII letters in lower case) have a Jaccard similarity of at least
    ``percent`` hundredths. ``component_id`` is the smallest ``doc_id``
    reachable over links, and ``kept`` marks the document that bears it;
    ``text_key`` is xxhash64 of the text.
    A null or blank text has an empty set and is linked with nothing. A row
    without ``doc_id`` takes part, and is never kept unless nothing else in its
    component has an id; its ``component_id`` may then be null. Repeated rows
    share a component, and each copy of the kept row is kept. Other columns are
    ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"), "text")
    sketched = materialize(texts.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        _sketch_batches, "doc_id long, text_key long, n_shingles long, set_key long, low0 long, low1 long, bands array<long>"),
        "near_sketches")
    classes = materialize(
        sketched.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min("doc_id").alias("id"), F.any_value("low0").alias("low0"), F.any_value("low1").alias("low1"),
             F.any_value("bands").alias("bands"))
        .select(F.struct(F.struct("id", "set_key").alias("node"), "low0", "low1").alias("x"), "bands"), "near_classes")
    banded = classes.select("x", F.explode("bands").alias("band")).repartition("band")  # dealt out once for both uses
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = materialize(banded.join(shared.hint("merge"), "band"), "near_bands")
    # Classes that share bands with most others stand in the middle of their group, and link most of it at once.
    ranks = crowded.groupBy("x.node").agg(F.sum("n").alias("mates"))
    ranked = crowded.join(ranks, F.col("x.node") == F.col("node")).select("band", "x", F.struct(-F.col("mates"), "x").alias("rank"))
    middle = ranked.groupBy("band").agg(F.min("rank").alias("rank")).select("band", F.col("rank.x").alias("y"))
    stars = materialize(crowded.join(middle, "band").where((F.col("x.node") != F.col("y.node")) & _alike("x", "y"))
                        .select(F.col("y.node").alias("a"), F.col("x.node").alias("b")).distinct(), "near_pairs")
    sets = _sets(stars.select(F.col("a").alias("node")).union(stars.select("b")), texts)
    links = materialize(stars.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
                        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b")
                        .where(_similar("sa", "sb", percent)).select("a", "b"), "near_links")
    found = connected_components(links)

    # Bands whose classes are still in more than one component may hold links between those. The join
    # compares full sets itself, and gives only pairs that are links.
    placed = crowded.join(found.withColumnRenamed("node", "n0"), F.col("x.node") == F.col("n0"), "left").select(
        "band", "x", F.coalesce("component", "x.node").alias("c"))
    mixed = placed.groupBy("band").agg(F.min("c").alias("c0"), F.max("c").alias("c1")).where("c0 != c1").select("band")
    open_bands = materialize(placed.join(mixed, "band"), "near_open")
    # Only classes whose sketch resembles one of another component can be linked; the others' sets are never fetched.
    others = open_bands.select(F.col("band").alias("band2"), F.col("x").alias("y"), F.col("c").alias("d"))
    alike = open_bands.join(others.hint("merge"), (F.col("band") == F.col("band2")) & (F.col("c") != F.col("d")) & _alike("x", "y"), "left_semi")
    open_bands = materialize(alike, "near_alike")
    sets = _sets(open_bands.select("x.node"), texts)
    full = open_bands.join(sets, F.col("x.node") == F.col("node")).select("band", "x", "c", "shingles")
    more = materialize(_across(full, percent), "near_links")
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))

    by_set = found.select(F.col("node.set_key").alias("set_key"), F.col("component.id").alias("linked"))
    ids = classes.select(F.col("x.node.set_key").alias("set_key"), F.col("x.node.id").alias("own"))
    groups = ids.join(by_set, "set_key", "left").select("set_key", F.coalesce("linked", "own").alias("component_id"))
    named = lambda c: F.when(F.col(c) != _LAST, F.col(c))
    return (sketched.select("doc_id", "text_key", "n_shingles", "set_key").join(groups, "set_key", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select(named("doc_id").alias("doc_id"), "n_shingles", named("component_id").alias("component_id"),
                    (F.col("doc_id") == F.col("component_id")).alias("kept"), "text_key"))


def without_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents with one of each group of near duplicates, columns as they were.

    Rows without shingles stay. Of rows that repeat both id and text, one stays.
    """
    marks = (near_duplicate_groups(docs, percent).groupBy("doc_id", "text_key")
             .agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).where("kept"))
    left = (docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
            .join(marks, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))))
    once = left.where("rows > 1").dropDuplicates(["id", "key"])
    return left.where("rows = 1").unionByName(once).select("row.*")
