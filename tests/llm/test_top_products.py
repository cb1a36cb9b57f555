"""Search by inner product against all products."""

import numpy as np
from pyspark.sql import functions as F

from tidewatch.llm import top_products as tp


def test_best_scores_equal_all_products():
    rng = np.random.default_rng(0)
    for n, d, high in ((3, 4, 5), (700, 8, 3), (3000, 64, 200), (2000, 3, 2)):
        vectors = rng.integers(-high, high + 1, (n, d))
        vectors[n // 2:] = vectors[n // 2:] * (rng.random((n - n // 2, d)) < 0.3) + 5 * high * (rng.random((n - n // 2, 1)) < 0.01)
        postings = tp.Postings(vectors)
        for own in range(0, n, max(1, n // 40)):
            scores = vectors @ vectors[own]
            places, got = postings.best(vectors[own], 5, own)
            others = np.delete(np.arange(n), own)
            want = others[np.lexsort((others, -scores[others]))][:5]
            top = places[np.lexsort((places, -got))][:5]
            assert top.tolist() == want.tolist() and (got == scores[places]).all()


def test_search_over_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(tp, "SHARD_VALUES", 1000)
    monkeypatch.setattr(tp, "BLOCK_VALUES", 60)
    monkeypatch.setattr(tp, "BLOCKS_AT_ONCE", 3)
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-9, 10, 6).tolist(), i) for i in range(500)]
    rows += [(500, None, 1), (510, [1, None], 1), (520, [], 1), (530, [1 << 40], 1), (None, [9] * 6, 1), (540, [-8, 8], 1), (3, [9] * 6, 1), (3, [9] * 6, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, values array<long>, score int").repartition(4)
    got = sorted(map(tuple, tp.top_products(vectors, F.col("vec_id") % 10 == 0).collect()), key=lambda r: r[:2])
    sound = [(i if i is not None else 1 << 62, np.array((v + [0] * 6)[:6])) for i, v, _ in rows if v is not None and None not in v and max(v, default=0) < 1 << 30]
    want = []
    for at, (q, x) in enumerate(sound):
        if q % 10 == 0 and q < 1 << 62:
            best = sorted((-int(x @ y), i) for j, (i, y) in enumerate(sound) if j != at)[:5]
            want += [(q, rank + 1, i if i < 1 << 62 else None, -s) for rank, (s, i) in enumerate(best)]
    assert got == sorted(want, key=lambda r: r[:2])
    assert tp.top_products(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
