"""Exact search for the vectors with the highest inner products, by MaxScore.

Vectors hold whole numbers. Like the words of a text, each component and sign has
a list of the vectors that carry it, and the greatest value in the list bounds what
it can add to a score. A search reads the lists with the highest bounds, the
essential ones, to their end. The rest together can't lift a vector to the scores
already found, so they are only asked about vectors that can still compete, and
components of opposite sign, which only lower a score, are asked last.

All vectors are dealt to shards of bounded size. Queries travel in blocks, and each
shard keeps its best few for every query; the best of all shards are the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.materialize import materialize
from tidewatch.session import ship_package

#: Components of a shard (4 MB), and of a block of queries (1 MB). So many blocks are sent to every executor at once.
SHARD_VALUES, BLOCK_VALUES, BLOCKS_AT_ONCE = 1 << 19, 1 << 17, 32
#: Larger components are refused, so that scores fit a long.
GREATEST = 1 << 27
#: The first vectors of a shard are scored before the others, as only found scores can rule anything out.
_FIRST = 512


class Postings:
    """The lists of one shard. ``vectors`` has a row per vector; missing components are 0."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.parts = [(0, min(_FIRST, len(vectors))), (min(_FIRST, len(vectors)), len(vectors))]
        #: By part, component and sign: the vectors, counted from the first of the part, and their values.
        self.lists = [[[(at, np.abs(c[low:high][at])) for at in (np.flatnonzero(c[low:high] > 0), np.flatnonzero(c[low:high] < 0))]
                       for c in self.columns] for low, high in self.parts]
        self.bounds = np.stack([self.columns.max(axis=1, initial=0), -self.columns.min(axis=1, initial=0)], axis=1)

    def best(self, query: np.ndarray, k: int, own: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all vectors but ``own`` that have one of the ``k`` highest scores; ties may add some."""
        query = query[:len(self.columns)]
        used = np.flatnonzero(query)
        sign = (query < 0).astype(int)
        bounds = np.abs(query[used]) * self.bounds[used, sign[used]]
        order = np.argsort(-bounds, kind="stable")
        used, bounds = used[order], bounds[order]
        # What this list and all later ones can add.
        rest = np.concatenate([np.cumsum(bounds[::-1])[::-1], [0]])
        places, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for (low, high), lists in zip(self.parts, self.lists):
            essential = len(used) if least is None or least <= 0 else int(np.argmax(rest < least))
            score = np.zeros(high - low, np.int64)
            for d in used[:essential]:
                at, values = lists[d][sign[d]]
                score[at] += abs(query[d]) * values
            left = np.arange(high - low)
            if low <= own < high:
                left = np.delete(left, own - low)
            for i in range(essential, len(used) + 1):
                if least is not None:
                    left = left[score[left] + rest[i] >= least]
                if i < len(used):
                    d = used[i]
                    score[left] += np.maximum(self.columns[d, low:high][left] * query[d], 0)
            for d in used:
                score[left] += np.minimum(self.columns[d, low:high][left] * query[d], 0)
                if least is not None:
                    left = left[score[left] >= least]
            places, scores = np.concatenate([places, left + low]), np.concatenate([scores, score[left]])
            if len(scores) >= k:
                least = np.partition(scores, len(scores) - k)[len(scores) - k]
                places, scores = places[scores >= least], scores[scores >= least]
        return places, scores


def _matrix(lists: pa.Array) -> np.ndarray:
    """A column of lists as rows of equal length, filled up with 0."""
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _search_batches(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                rows, ids, vectors, query_rows, query_ids, queries = (c[r].values for c in batch.columns)
                rows, ids, query_rows = rows.to_numpy(), ids.to_numpy(zero_copy_only=False), query_rows.to_numpy()
                # In order of vec_id, the first of equal scores are those to keep.
                order = np.lexsort((rows, ids))
                rows, ids, postings = rows[order], ids[order], Postings(_matrix(vectors)[order])
                own = {int(row): i for i, row in enumerate(rows)}
                found = []
                for i, query in enumerate(_matrix(queries)):
                    places, scores = postings.best(query, k, own.get(int(query_rows[i]), -1))
                    top = np.lexsort((places, -scores))[:k]
                    found.append((np.full(len(top), i), places[top], scores[top]))
                i, places, scores = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(query_rows[i]), query_ids.take(pa.array(i)), pa.array(ids[places]), pa.array(scores)],
                                                 names=["query_row", "query_id", "id", "score"])
    return run


def _packed(rows: DataFrame, into: str, most_values: int) -> tuple[DataFrame, int]:
    """Rows of about ``most_values`` components each, numbered in column ``into``, and how many there are."""
    parts = -(-(rows.agg(F.sum(F.size("values") + 1)).first()[0] or 0) // most_values)
    dealt = rows.withColumn(into, F.pmod(F.xxhash64("row"), F.lit(max(parts, 1))))
    packed = dealt.groupBy(into).agg(F.collect_list(F.struct("row", "id", "values")).alias("v"))
    return packed.select(into, *[F.col("v")[c].alias(c) for c in ("row", "id", "values")]), parts


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each row that ``is_query`` holds for, the ``k`` other rows with the highest inner products.

    ``vectors`` has ``vec_id`` and ``values``, an array of whole numbers; shorter
    ones count as filled up with 0. Columns: ``query_id``, ``rank`` (from 1),
    ``vec_id``, ``score``; ties go to the smaller ``vec_id``, rows without one
    come last. A row whose array is null, or holds null or a number beyond
    ``GREATEST``, takes no part. Repeated rows are rows of their own. Other
    columns are ignored unless ``is_query`` needs them; an empty table gives an
    empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sound = F.forall("values", lambda v: v.isNotNull() & v.between(-GREATEST, GREATEST))
    last = (1 << 63) - 1
    rows = materialize(vectors.where(sound).select(
        F.monotonically_increasing_id().alias("row"), F.coalesce(F.col("vec_id").cast("long"), F.lit(last)).alias("id"),
        F.col("values").cast("array<long>").alias("values"), F.coalesce(is_query, F.lit(False)).alias("asks")), "product_rows")
    shards, n = _packed(rows, "shard", SHARD_VALUES)
    shards = materialize(shards.repartitionByRange(max(n, 1), "shard"), "product_shards")  # a file each, so that tasks are even
    queries, blocks = _packed(rows.where("asks"), "block", BLOCK_VALUES)
    queries = materialize(queries.withColumnsRenamed({"row": "query_row", "id": "query_id", "values": "query"}), "product_queries")
    named = lambda c: F.when(F.col(c) != last, F.col(c))
    place = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "id"))
    found = [spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")]
    for first in range(0, blocks, BLOCKS_AT_ONCE):
        sent = F.broadcast(queries.where(F.col("block").between(first, first + BLOCKS_AT_ONCE - 1)))
        wanted = F.sequence(F.lit(first).cast("long"), F.lit(min(blocks, first + BLOCKS_AT_ONCE) - 1).cast("long"))
        pairs = shards.withColumn("block", F.explode(wanted)).join(sent, "block")
        best = pairs.select("row", "id", "values", "query_row", "query_id", "query").mapInArrow(
            _search_batches(k), "query_row long, query_id long, id long, score long")
        found.append(materialize(best.withColumn("rank", place).where(F.col("rank") <= k).select(
            named("query_id").alias("query_id"), "rank", named("id").alias("vec_id"), "score"), "products"))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
