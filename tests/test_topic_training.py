"""Models trained from the statuses alone."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tidewatch.operators import features as ft
from tidewatch.operators.feature_model import feature_pipeline, with_features
from tidewatch.plans import digest, model_reuse, topic_training


def test_saved_pipeline_gives_the_weights_of_the_saved_idf(spark, sf001, scratch):
    docs = model_reuse.status_documents(spark, sf001, resolve_reposts=False)
    feature_pipeline().fit(docs).save(scratch + "/features")
    posts = digest.filtered_posts(spark, sf001).select("message_id", "processed_text")
    got = with_features(PipelineModel.load(scratch + "/features").transform(posts))
    got = {(r.message_id, r.bucket): r.weight for r in ft.explode_entries(got, ["message_id"], "features", "weight").collect()}
    want = {(r.message_id, r.bucket): r.weight for r in model_reuse.idf_model_reuse(spark, sf001).collect()}
    assert got.keys() == want.keys() != set() and all(abs(got[k] - w) < 1e-9 for k, w in want.items())
    # The IDF itself, counted in Python.
    tokens = [set(r.b) for r in ft.tokenize(docs).select(ft.token_buckets("tokens").alias("b")).collect()]
    counts = {r.message_id: r.b for r in ft.tokenize(posts).select("message_id", ft.token_buckets("tokens").alias("b")).collect()}
    for (message, bucket), weight in list(want.items())[:200]:
        idf = np.log((len(tokens) + 1) / (sum(bucket in t for t in tokens) + 1))
        assert abs(weight - counts[message].count(bucket) * idf) < 1e-9


def _lloyd(x, centers):
    near = None
    for _ in range(20):
        new = ((x[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        if near is not None and (new == near).all():
            break
        near = new
        centers = np.array([x[near == j].mean(axis=0) if (near == j).any() else centers[j] for j in range(len(centers))])
    return ((x[:, None] - centers) ** 2).sum(axis=2).min(axis=1).sum()


def test_training_is_as_good_as_from_random_documents(spark, sf001):
    rows = topic_training.topic_model_train(spark, sf001).collect()
    docs = ft.featurize(model_reuse.status_documents(spark, sf001, resolve_reposts=True))
    x = np.array([r.x for r in docs.select(ft.dense_from_sparse("features").alias("x")).collect()])
    rng = np.random.default_rng(9)
    different = np.unique(x, axis=0)
    errors = [_lloyd(x, different[rng.choice(len(different), 5, replace=False)]) for _ in range(20)]
    assert sum(r.sse for r in rows) <= 1.05 * np.median(errors)
    assert [r.cluster_id for r in rows] == [0, 1, 2, 3, 4] and sum(r.members for r in rows) == len(x)
    assert sum(r.feed_posts for r in rows) == digest.filtered_posts(spark, sf001).count()
    centers = np.array([r.center for r in rows])
    assert np.bincount(((x[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1), minlength=5).tolist() == [r.members for r in rows]


def test_few_different_documents_are_their_own_centres(spark):
    vectors = [[(0, 1.0)], [(3, 2.0), (7, 1.5)], []] * 4
    points = spark.createDataFrame(list(enumerate(vectors)), f"id long, features {ft.FEATURES_TYPE}")
    centers = topic_training.seeded_centers(points, 5, 0, "id", dim=8)
    assert {tuple(c) for c in centers} == {(1, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 2, 0, 0, 0, 1.5), (0,) * 8}
    assert np.array_equal(centers, topic_training.seeded_centers(points.orderBy(F.desc("id")), 5, 0, "id", dim=8))
    assert topic_training.seeded_centers(points.limit(0), 5, 0, "id", dim=8) is None


def test_features_list_each_used_bucket_once_in_order(spark):
    from tidewatch.operators.feature_model import feature_pipeline, with_features

    # Two texts share the first word, so its weight is zero, and it is still listed.
    docs = spark.createDataFrame([(0, "patch patch server"), (1, "patch  leak")], "id long, processed_text string")
    rows = with_features(feature_pipeline().fit(docs).transform(docs)).orderBy("id").collect()
    assert [len(r.features) for r in rows] == [2, 3]
    assert all([e.bucket for e in r.features] == sorted({e.bucket for e in r.features}) for r in rows)
    assert all([e.weight for e in r.features].count(0.0) == 1 for r in rows)
