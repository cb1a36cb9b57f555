"""Online k-means: the update rule, its distributed form and the window fold."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidewatch.operators import kmeans as km


def dense_points(spark, pts):
    rows = [(i, f"p{i}", [{"bucket": j, "weight": float(v)} for j, v in enumerate(p) if v != 0])
            for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "message_id long, text string, "
                                       "features array<struct<bucket:int,weight:double>>")


def model(centres, weights):
    return km.KMeansModel(list(range(len(centres))), weights, np.array(centres, dtype=float))


CASES = [
    # centres, weights, points, decay, unit, new centres, new weights
    ([[0, 0], [10, 10]], [8, 8], [[1, 0], [3, 0], [9, 10]], 0.5, "points",
     [[4 / 3, 0], [9.5, 10]], [3, 2]),
    ([[0, 0], [10, 10]], [8, 8], [[1, 0], [3, 0], [9, 10]], 0.5, "batches",
     [[2 / 3, 0], [9.8, 10]], [6, 5]),
    ([[0, 0], [50, 50], [90, 90]], [0, 0, 0], [[1, 0], [3, 0]], 0.5, "points",
     [[2 + 2e-14, 1e-14], [2 - 2e-14, -1e-14], [90, 90]], [1, 1, 0]),
    ([[0, 0], [2, 0]], [1, 1], [[1, 0]], 1.0, "batches", [[0.5, 0], [2, 0]], [2, 1]),
    ([[0, 0], [2, 0]], [4, 4], [], 0.5, "points", [[0, 0], [2, 0]], [4, 4]),
]


@pytest.mark.parametrize("case", CASES)
def test_update_rule_distributed(spark, case):
    centres, weights, pts, decay, unit, want_c, want_w = case
    m = model(centres, weights)
    new = km.update(dense_points(spark, pts), m, decay, unit) if pts else km.apply_update(
        m, np.zeros(m.k), np.zeros((m.k, m.dim)), decay, unit)
    assert np.allclose(new.centers, np.array(want_c, dtype=float), rtol=0, atol=1e-15)
    assert np.allclose(new.weights, want_w)


def test_assignment_ties_go_to_lowest_id(spark):
    m = model([[0, 0], [2, 0]], [1, 1])
    a = km.with_assignment(dense_points(spark, [[1, 0]]), m).first()
    assert (a.cluster_id, a.distance) == (0, 1.0)


def test_split_of_saved_models(spark, sf001):
    from tidewatch.plans.digest import kmeans_split_dying

    out = kmeans_split_dying(spark, sf001).collect()
    by_model = {}
    for r in out:
        by_model.setdefault(r.model_name, []).append(r)
    raw = spark.read.parquet(f"{sf001}/model_centers.parquet").collect()
    for name, rows in by_model.items():
        src = sorted([r for r in raw if r.model_name == name], key=lambda r: r.cluster_id)
        m = km.KMeansModel([r.cluster_id for r in src], [r.weight for r in src],
                           np.array([r.center for r in src]))
        want = km.split_dying(m)
        rows = sorted(rows, key=lambda r: r.cluster_id)
        assert [r.split for r in rows] == list(want.split)
        assert np.allclose([r.weight for r in rows], want.weights)
        assert np.array_equal(np.array([r.center for r in rows]), want.centers)
    assert sum(r.split for r in out) == 2 * sum(
        1 for name in by_model if any(r.split for r in by_model[name]))


def test_representative_has_least_distance(spark, sf001):
    from tidewatch.plans import digest

    feats, model_ = digest._stepped(spark, sf001, digest.DIGEST_MODEL)
    scored = km.with_assignment(feats, model_)
    reps = km.representatives(scored).collect()
    mins = {r.cluster_id: r.m for r in scored.groupBy("cluster_id").agg(F.min("distance").alias("m")).collect()}
    assert reps
    for r in reps:
        assert r.distance == mins[r.cluster_id]
        ties = scored.where((F.col("cluster_id") == r.cluster_id) & (F.col("distance") == r.distance))
        assert r.message_id == ties.agg(F.min("message_id")).first()[0]


def test_batch_digest_matches_dense_numpy(spark, sf001):
    """Brute force: dense vectors, full-precision numpy step, same result."""
    from tidewatch.operators import features as ft
    from tidewatch.plans import digest

    feats = digest.filtered_features(spark, sf001).select(
        "message_id", "text", ft.dense_from_sparse("features").alias("x")).collect()
    ids = np.array([r.message_id for r in feats])
    X = np.array([r.x for r in feats])
    m = km.load_saved_model(spark, sf001, digest.DIGEST_MODEL)
    d_old = ((X[:, None, :] - m.centers[None, :, :]) ** 2).sum(axis=2)
    old = d_old.argmin(axis=1)
    counts = np.bincount(old, minlength=m.k).astype(float)
    sums = np.zeros_like(m.centers)
    np.add.at(sums, old, X)
    new = km.apply_update(m, counts, sums, 0.5, "points")
    d_new = ((X[:, None, :] - new.centers[None, :, :]) ** 2).sum(axis=2)
    assign = d_new.argmin(axis=1)
    want = {}
    for j in np.unique(assign):
        members = np.where(assign == j)[0]
        best = min(members, key=lambda i: (round(d_new[i, j], 6), ids[i]))
        want[int(j)] = (int(ids[best]), d_new[best, j])
    got = {r.cluster_id: (r.message_id, r.distance)
           for r in digest.cluster_representatives(spark, sf001).collect()}
    assert set(got) == set(want)
    for j in want:
        assert got[j][0] == want[j][0]
        assert np.isclose(got[j][1], want[j][1], rtol=1e-9, atol=1e-9)


def test_fold_resumes_from_saved_state(spark, sf001, scratch):
    from tidewatch.plans import model_reuse as mr

    idf = mr.train_and_save_idf(spark, sf001, scratch)
    once = mr.daily_model(spark, sf001, scratch + "/once", idf)
    days = sorted(r.day for r in once.select("day").distinct().collect())
    mr.daily_model(spark, sf001, scratch + "/twice", idf, until_day=days[0]).count()
    resumed = mr.daily_model(spark, sf001, scratch + "/twice", idf)
    cols = ["day", "cluster_id", F.round("weight", 9).alias("w"),
            F.transform("center", lambda x: F.round(x, 9)).alias("c")]
    assert once.count() == resumed.count() > 0
    assert once.select(*cols).exceptAll(resumed.select(*cols)).count() == 0


def test_training_rounds_cost_less_than_an_assignment_by_expressions(spark):
    from tidewatch.plans import model_reuse as mr

    points = spark.range(20_000, numPartitions=8).select(F.transform(F.sequence(F.lit(0), F.lit(39)), lambda i: F.struct(
        (i * 5).cast("int").alias("bucket"), F.rand(3).alias("weight"))).alias("features")).cache()
    model = km.random_centers(spark, 20, 500)

    def seconds(run):
        run()
        start = time.perf_counter()
        run()
        return time.perf_counter() - start

    once = seconds(lambda: km.with_assignment(points, model).write.format("noop").mode("overwrite").save())
    assert seconds(lambda: mr.lloyd(points, model, 4)) < 4 * max(once, 0.5)
    points.unpersist()


def test_lloyd_matches_dense_numpy(spark, sf001, scratch):
    from tidewatch.operators import features as ft
    from tidewatch.plans import model_reuse as mr

    docs = mr.status_documents(spark, sf001, resolve_reposts=True)
    rows = ft.featurize(docs).select(ft.dense_from_sparse("features").alias("x")).collect()
    X = np.array([r.x for r in rows])
    init = km.load_saved_model(spark, sf001, "corpus_k5_d500")
    C = init.centers.copy()
    prev = None
    for _ in range(20):
        a = ((X[:, None, :] - C[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        if prev is not None and (a == prev).all():
            break
        moved = C.copy()
        for j in range(init.k):
            if (a == j).any():
                moved[j] = X[a == j].mean(axis=0)
        prev, C = a, moved
    members = np.bincount(a, minlength=init.k)
    sse = np.array([((X[a == j] - C[j]) ** 2).sum() for j in range(init.k)])
    got = {r.cluster_id: r for r in mr.corpus_kmeans_train(spark, sf001, out_dir=scratch).collect()}
    for j, c in enumerate(init.cluster_ids):
        r = got[int(c)]
        assert r.members == members[j]
        assert np.isclose(r.sse, sse[j], rtol=1e-9, atol=1e-6)
        assert np.allclose(r.center, C[j], rtol=1e-9, atol=1e-12)


def test_random_centers_are_seeded_gaussians(spark):
    a = km.random_centers(spark, 5, 500, weight=0.0, seed=7)
    b = km.random_centers(spark.newSession(), 5, 500, weight=0.0, seed=7)
    c = km.random_centers(spark, 5, 500, weight=0.0, seed=8)
    assert a.centers.shape == (5, 500)
    assert np.array_equal(a.centers, b.centers)
    assert not np.array_equal(a.centers, c.centers)
    assert list(a.weights) == [0.0] * 5 and list(a.cluster_ids) == [0, 1, 2, 3, 4]
    assert abs(a.centers.mean()) < 0.1 and abs(a.centers.std() - 1.0) < 0.1
