"""Near-duplicate vectors by navigable small-world graphs per shard.

Vectors of one label are dealt to shards of bounded size, and each shard gets a
hierarchical graph in which every vector is linked to near ones in several
directions. Every shard is searched for the neighbours of all vectors of its
label, a pair of shards per task. The beam of a search starts narrow; it is
widened until an audit finds all neighbours that an exact comparison finds for
a sample of the vectors, and all planted vectors that lie just inside the
threshold. Where even a wide beam misses some, and for vectors with more
neighbours than the beam holds, as in a shard full of copies, the comparison is
exact. What is found is verified by its cosine in double precision.

All shards of a label are searched for each of its vectors, so shards are as large
as the memory of a task allows: the cost of a search grows with the logarithm of a
shard's size, but with the number of shards in proportion.

A task returns, for each vector, its number of neighbours and one link to the
representative of those it reaches, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.components import connected_components
from tidewatch.operators.materialize import materialize
from tidewatch.session import ship_package

LEAST_COSINE = 0.93
#: Components of all vectors of a shard: 8 MB in double precision, or 16,384 vectors of 64 components.
SHARD_VALUES = 1 << 20
LINKS, BUILD_BEAM, BEAM = 12, 32, 24
#: Beyond this, an exact comparison costs less than a wider beam.
WIDEST_BEAM = 384
_AT_ONCE, _AUDITED = 256, 64
#: Single precision decides what is verified in double precision; it errs by less than this.
_MARGIN = 1e-4
_LAST = (1 << 63) - 1
#: A table of this many labels or fewer is sent to every executor; a larger one is joined.
MOST_SENT = 100_000


def _cosines(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosines of each unit vector with its own row of others."""
    return (others @ ones[:, :, None])[:, :, 0]


class Graph:
    """A hierarchical navigable small-world graph over unit vectors; inserts and searches run in batches."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.x = vectors.astype(np.float32)
        n = len(vectors)
        draw = np.random.default_rng(seed).random(n)
        levels = np.minimum((-np.log(1 - draw) / np.log(LINKS)).astype(int), 4)
        levels[0] = levels.max(initial=0)
        self.layers = [np.full((n, 2 * LINKS if layer == 0 else LINKS), -1, np.int32) for layer in range(levels[0] + 1)]
        done = 1
        while done < n:
            new = np.arange(done, min(n, done + min(max(done, 16), _AT_ONCE)))
            self._insert(new, levels)
            done += len(new)

    def _insert(self, new: np.ndarray, levels: np.ndarray) -> None:
        entry = np.zeros((len(new), 1), np.int32)
        among = self.x[new] @ self.x[new].T
        for layer in range(len(self.layers) - 1, -1, -1):
            beam, _ = self._search_layer(self.x[new], entry, layer, BUILD_BEAM)
            entry = beam[:, :4]
            here = levels[new] >= layer
            if not here.any():
                continue
            # Vectors of one batch see each other too.
            peers = np.where(here[None, :] & (new[None, :] != new[:, None]), among, -2)
            near = np.argsort(-peers, axis=1)[:, :LINKS]
            near = np.where(np.take_along_axis(peers, near, 1) > -2, new[near], -1)
            self._link(new[here], np.concatenate([beam[here], near[here].astype(np.int32)], axis=1), layer)

    def _link(self, nodes: np.ndarray, candidates: np.ndarray, layer: int) -> None:
        width = self.layers[layer].shape[1]
        self.layers[layer][nodes] = self._spread(nodes, candidates, width)
        back = self.layers[layer][nodes]
        ours, theirs = np.repeat(nodes, width), back.ravel()
        ours, theirs = ours[theirs >= 0], theirs[theirs >= 0]
        order = np.argsort(theirs, kind="stable")
        touched, first, n = np.unique(theirs[order], return_index=True, return_counts=True)
        more = np.full((len(touched), n.max(initial=0)), -1, np.int32)
        more[np.repeat(np.arange(len(touched)), n), np.arange(len(order)) - np.repeat(first, n)] = ours[order]
        self.layers[layer][touched] = self._spread(touched, np.concatenate([self.layers[layer][touched], more], axis=1), width)

    def _spread(self, nodes: np.ndarray, candidates: np.ndarray, width: int) -> np.ndarray:
        """Near candidates that lie in different directions first, then the nearest of the rest."""
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        candidates[candidates == nodes[:, None]] = -1
        near = np.where(candidates >= 0, _cosines(self.x[nodes], self.x[candidates]), -3)
        order = np.argsort(-near, axis=1)[:, :2 * width]
        candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
        x = self.x[candidates]
        between = x @ x.transpose(0, 2, 1)
        taken = np.zeros(candidates.shape, bool)
        for k in range(candidates.shape[1]):
            closest = np.where(taken, between[:, k], -2).max(axis=1)
            taken[:, k] = (candidates[:, k] >= 0) & (closest < near[:, k]) & (taken.sum(axis=1) < width)
        order = np.argsort(np.where(taken, -10, 0) - near, axis=1, kind="stable")[:, :width]
        out = np.full((len(nodes), width), -1, np.int32)
        out[:, :order.shape[1]] = np.take_along_axis(candidates, order, 1)
        return out

    def _search_layer(self, queries: np.ndarray, entry: np.ndarray, layer: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes found for each query, nearest first (-1 where there are fewer), and their cosines."""
        q, links = len(queries), self.layers[layer]
        seen = np.zeros((q, len(self.x) + 1), bool)
        seen[:, -1] = True
        beam, near, opened = np.full((q, width), -1, np.int32), np.full((q, width), -3, np.float32), np.ones((q, width), bool)
        fresh, rows = entry[:, :width], np.arange(q)
        while len(rows):
            # A node may be offered twice in one step; only its first place counts.
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            fresh = np.where(seen[rows[:, None], fresh], -1, fresh)
            seen[rows[:, None], fresh] = True
            cosines = np.where(fresh >= 0, _cosines(queries[rows], self.x[fresh]), -3)
            near_all = np.concatenate([near[rows], cosines], axis=1)
            order = np.argsort(-near_all, axis=1, kind="stable")[:, :width]
            beam[rows] = np.take_along_axis(np.concatenate([beam[rows], fresh], axis=1), order, 1)
            near[rows] = np.take_along_axis(near_all, order, 1)
            opened[rows] = np.take_along_axis(np.concatenate([opened[rows], fresh < 0], axis=1), order, 1)
            rows = rows[~opened[rows].all(axis=1)]
            nearest = np.argsort(opened[rows], axis=1, kind="stable")[:, :4]  # the nearest that are not opened yet
            closed = ~np.take_along_axis(opened[rows], nearest, 1)
            opened[rows[:, None], nearest] = True
            nodes = np.where(closed, beam[rows[:, None], nearest], -1)
            fresh = np.where(nodes[..., None] >= 0, links[nodes], -1).reshape(len(rows), nearest.shape[1] * links.shape[1])
        return beam, near

    def search(self, queries: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of queries and nodes that are near each other by the beam, with cosines, batch by batch."""
        for at in range(0, len(queries), _AT_ONCE):
            part = queries[at:at + _AT_ONCE].astype(np.float32)
            entry = np.zeros((len(part), 1), np.int32)
            for layer in range(len(self.layers) - 1, 0, -1):
                entry = self._search_layer(part, entry, layer, 4)[0]
            beam, near = self._search_layer(part, entry, 0, width)
            rows, columns = np.nonzero(near >= LEAST_COSINE - _MARGIN)
            yield rows + at, beam[rows, columns], near[rows, columns]


def _exact(queries: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for at in range(0, len(queries), _AT_ONCE):
        rows, columns = np.nonzero(queries[at:at + _AT_ONCE] @ vectors.T >= LEAST_COSINE)
        yield rows + at, columns


def _planted(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Vectors that lie at the threshold from the given ones."""
    aside = rng.standard_normal(vectors.shape)
    aside -= np.einsum("nd,nd->n", aside, vectors)[:, None] * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    cosine = LEAST_COSINE + 0.001
    return cosine * vectors + np.sqrt(1 - cosine ** 2) * aside


def near_pairs(graph: Graph, queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (query, vector) with a cosine of at least the threshold, and the queries that need an exact comparison."""
    rng = np.random.default_rng(len(vectors))
    sample = queries[rng.choice(len(queries), min(_AUDITED, len(queries)), replace=False)]
    targets = rng.choice(len(vectors), min(_AUDITED, len(vectors)), replace=False)
    planted = _planted(vectors[targets], rng) if vectors.shape[1] > 1 else vectors[targets]
    exact = [(rows, columns) for rows, columns in _exact(sample, vectors)]
    # More neighbours than a beam holds are left to the exact comparison, so they say nothing about the graph.
    many = np.bincount(np.concatenate([rows for rows, _ in exact]), minlength=len(sample))
    wanted = [(int(r), int(c)) for rows, columns in exact for r, c in zip(rows, columns) if many[r] < WIDEST_BEAM]
    width = BEAM
    while width <= WIDEST_BEAM and 4 * width <= len(vectors):
        found = {(int(r), int(c)) for rows, columns, _ in graph.search(sample, width) for r, c in zip(rows, columns)}
        hits = {(int(r), int(c)) for rows, columns, _ in graph.search(planted, width) for r, c in zip(rows, columns)}
        seen = all(pair in found for pair in wanted if many[pair[0]] < width)
        if seen and sum((i, int(t)) in hits for i, t in enumerate(targets)) >= 0.99 * len(targets):
            parts, full = [], []
            for rows, columns, _ in graph.search(queries, width):
                ends, n = np.unique(rows, return_counts=True)
                spilled = ends[n >= width]
                near = np.einsum("nd,nd->n", queries[rows], vectors[columns]) >= LEAST_COSINE
                keep = near & ~np.isin(rows, spilled)
                parts.append((rows[keep], columns[keep].astype(np.int64)))
                full.append(spilled)
            return *(np.concatenate(x) for x in zip(*parts)), np.concatenate(full)
        width *= 4
    return np.zeros(0, np.int64), np.zeros(0, np.int64), np.arange(len(queries))


def _merge(least: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked places; ``least`` holds the smallest place of each one's group."""
    while True:
        x, y = least[a], least[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
        while (least[least] != least).any():
            least[:] = least[least]


def count_links(searches: list[tuple], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows linked with each place, and the smallest place of its group.

    A search is (graph, vectors, their first place, queries, their first place).
    A pair counts whichever end finds it. The links of a query that was compared
    exactly are counted at once and never kept, so a large group of copies takes no memory.
    """
    n = len(copies)
    linked, least, whole = np.zeros(n), np.arange(n), np.zeros(n, bool)
    sparse, exact = [], []
    for graph, vectors, to, queries, start in searches:
        rows, columns, full = near_pairs(graph, queries, vectors)
        sparse.append((rows + start, columns + to))
        exact.append(full)
        whole[full + start] = True
    for (_, vectors, to, queries, start), full in zip(searches, exact):
        for rows, columns in _exact(queries[full], vectors):
            a, b = full[rows] + start, columns + to
            a, b = a[a != b], b[a != b]
            linked += np.bincount(a, copies[b], n)
            _merge(least, a, b)
            sparse.append((a[~whole[b]], b[~whole[b]]))
    a, b = (np.concatenate(x) for x in zip(*sparse))
    a, b = a[a != b], b[a != b]
    _merge(least, a, b)
    a, b = np.divmod(np.unique(np.concatenate([a * n + b, b * n + a])), n)
    a, b = a[~whole[a]], b[~whole[a]]
    return (linked + np.bincount(a, copies[b], n)).astype(np.int64), least


def _unit(blob: bytes, n: int) -> np.ndarray:
    x = np.frombuffer(blob, np.float64).reshape(n, -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _shard(group: pd.DataFrame) -> pd.DataFrame:
    """A shard's vectors and their graph in one row."""
    group = group.sort_values(["id", "key"])
    x = np.stack(group["vector"].to_list()).astype(np.float64)
    graph = Graph(_unit(x.tobytes(), len(x)))
    return pd.DataFrame({"group": [group["group"].iloc[0]], "shard": [group["shard"].iloc[0]], "ids": [group["id"].to_numpy()], "keys": [group["key"].to_numpy()],
                         "copies": [group["copies"].to_numpy()], "vectors": [x.tobytes()], "widths": [[g.shape[1] for g in graph.layers]],
                         "links": [b"".join(g.tobytes() for g in graph.layers)]})


def _graph(vectors: np.ndarray, widths: list[int], links: bytes) -> Graph:
    graph, at = Graph.__new__(Graph), 0
    graph.x, graph.layers = vectors.astype(np.float32), []
    for w in widths:
        size = 4 * len(vectors) * w
        graph.layers.append(np.frombuffer(links[at:at + size], np.int32).reshape(-1, w))
        at += size
    return graph


def _link_shards(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for p in batch.itertuples():
            x, y = _unit(p.vectors, len(p.ids)), _unit(p.vectors2, len(p.ids2))
            same = p.shard == p.shard2
            graph = _graph(x, p.widths, p.links)
            if same:
                linked, least = count_links([(graph, x, 0, x, 0)], p.copies)
            else:
                other = _graph(y, p.widths2, p.links2)
                linked, least = count_links([(graph, x, 0, y, len(x)), (other, y, len(x), x, 0)], np.concatenate([p.copies, p.copies2]))
            ids, keys = (p.ids, p.keys) if same else (np.concatenate([p.ids, p.ids2]), np.concatenate([p.keys, p.keys2]))
            some = np.flatnonzero(linked)
            yield pd.DataFrame({"id": ids[some], "key": keys[some], "linked": linked[some],
                                "to_id": ids[least[some]], "to_key": keys[least[some]]})


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each row.

    Rows (``vec_id``, ``embedding``, ``label``) are linked if their labels are
    equal and their cosine is at least ``LEAST_COSINE``. ``component_id`` is the
    smallest ``vec_id`` reachable over links and ``kept`` marks the row that bears
    it. A row without label, or whose vector is null, empty, zero or has null or
    non-finite components, is linked with nothing; so are vectors of different
    length. Repeated rows are linked with each other. A row without ``vec_id``
    takes part but is never kept. Other columns are ignored; an empty table gives
    an empty result.
    """
    ship_package(vectors.sparkSession)
    sound = F.coalesce(F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                       & F.exists("vector", lambda v: v != 0), F.lit(False))
    rows = materialize(vectors.select(F.coalesce(F.col("vec_id").cast("long"), F.lit(_LAST)).alias("id"),
                                      F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("string").alias("label"))
                       .withColumn("group", F.concat_ws(" ", F.size("vector"), "label"))
                       .select("id", F.when(F.col("label").isNotNull() & sound, F.xxhash64("id", "group", "vector")).alias("key"),
                               "group", "vector"), "vector_rows")
    distinct = rows.where("key is not null").groupBy("id", "key", "group").agg(F.any_value("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))
    sizes = materialize(rows.where("key is not null").groupBy("group").count(), "vector_groups")
    sizes = F.broadcast(sizes) if sizes.count() <= MOST_SENT else sizes
    dealt = distinct.join(sizes, "group").withColumn("shard", F.pmod(F.xxhash64("key"), F.ceil(F.col("count") * F.size("vector") / SHARD_VALUES)))
    shards = materialize(dealt.select("group", "shard", "id", "key", "copies", "vector").groupBy("group", "shard").applyInPandas(
        _shard, "group string, shard long, ids array<long>, keys array<long>, copies array<long>, vectors binary, widths array<int>, links binary"), "vector_shards")
    others = shards.select("group", *[F.col(c).alias(c + "2") for c in shards.columns if c != "group"])
    # One pair of shards a task or so: each brings a few megabytes and the work of many searches.
    pairs = shards.join(others, "group").where("shard <= shard2").repartition(F.xxhash64("group", "shard", "shard2"))
    links = materialize(pairs.mapInPandas(_link_shards, "id long, key long, linked long, to_id long, to_key long"), "vector_links")
    node = lambda a, b: F.struct(F.col(a).alias("id"), F.col(b).alias("key"))
    found = connected_components(links.select(node("id", "key").alias("a"), node("to_id", "to_key").alias("b")))
    counts = links.groupBy("id", "key").agg(F.sum("linked").alias("linked")).join(distinct.select("id", "key", "copies"), ["id", "key"], "full")
    result = counts.join(found.select("node.id", "node.key", F.col("component.id").alias("component")), ["id", "key"], "left")
    named = lambda c: F.when(F.col(c) != _LAST, F.col(c))
    return (rows.select("id", "key").join(result, ["id", "key"], "left")
            .withColumn("component", F.coalesce("component", "id"))
            .select(named("id").alias("vec_id"), (F.coalesce("linked", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                    named("component").alias("component_id"), ((F.col("id") == F.col("component")) & (F.col("id") != _LAST)).alias("kept")))
