"""Train the digest's model where none exists: features and centres from collected statuses alone.

Start centres are found by k-means||: in each of a few rounds, documents are drawn
with a chance in proportion to their squared distance from the nearest one drawn
so far. The few dozen drawn, each with the number of documents near it, are
clustered on their own, and Lloyd's algorithm over all documents does the rest.
Draws depend on the seed and the document's id, not on partitions or row order.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import storage
from tidewatch.operators import kmeans as km
from tidewatch.operators.feature_model import feature_pipeline, with_features
from tidewatch.operators.features import NUM_FEATURES
from tidewatch.operators.materialize import materialize
from tidewatch.plans.digest import filtered_posts
from tidewatch.plans.model_reuse import lloyd, status_documents
from tidewatch.session import work_dir

ROUNDS, DRAWN_PER_CLUSTER, RESTARTS = 5, 2, 20


def _model(centers: np.ndarray) -> km.KMeansModel:
    return km.KMeansModel(np.arange(len(centers)), np.zeros(len(centers)), centers)


def _dense(features, dim: int) -> np.ndarray:
    out = np.zeros(dim)
    for e in features:
        out[e.bucket] = e.weight
    return out


def weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` centres of a few weighted points: the best of several runs from spread-out starts."""
    best = None
    for _ in range(RESTARTS):
        centers = points[[rng.choice(len(points), p=weights / weights.sum())]]
        for _ in range(k - 1):
            far = weights * ((points[:, None] - centers) ** 2).sum(axis=2).min(axis=1)
            # With fewer different points than clusters, the last centres repeat the first point.
            centers = np.vstack([centers, points[rng.choice(len(points), p=far / far.sum()) if far.sum() > 0 else 0]])
        for _ in range(20):
            near = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
            centers = np.array([np.average(points[near == j], axis=0, weights=weights[near == j]) if (near == j).any() else centers[j]
                                for j in range(k)])
        error = (weights * ((points[:, None] - centers) ** 2).sum(axis=2).min(axis=1)).sum()
        if best is None or error < best[0]:
            best = error, centers
    return best[1]


def seeded_centers(points: DataFrame, k: int, seed: int, key: str, dim: int = NUM_FEATURES) -> np.ndarray | None:
    """Start centres for sparse ``features``, drawn by ``seed`` and ``key``; none without points.

    The driver gets ``DRAWN_PER_CLUSTER * k`` documents in each round."""
    def draw(distance, n: int, round_: int) -> list[np.ndarray]:
        # The least of these are a sample without replacement, in proportion to the distance.
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(round_), key), 11).cast("double") + 1) / float(1 << 53)
        rows = (scored.where(distance > 0).select("features", (-F.log(uniform) / distance).alias("turn"), key)
                .orderBy("turn", key).limit(n).collect())
        return [_dense(r.features, dim) for r in rows]

    scored = points
    drawn = draw(F.lit(1.0), 1, 0)
    if not drawn:
        return None
    for i in range(ROUNDS):
        scored = km.with_assignment(points, _model(np.array(drawn)))
        # What rounding leaves of a distance between equal vectors is none.
        drawn += draw(F.when(F.col("distance") > 1e-9, F.col("distance")), DRAWN_PER_CLUSTER * k, i + 1)
    sizes = {r.cluster_id: r["count"] for r in km.with_assignment(points, _model(np.array(drawn))).groupBy("cluster_id").count().collect()}
    weights = np.array([sizes.get(i, 0) for i in range(len(drawn))], float)
    return weighted_kmeans(np.array(drawn), weights, k, np.random.default_rng(seed))


def topic_model_train(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 5, seed: int = 0) -> DataFrame:
    """Fit features and ``k`` centres on the statuses, save both, and load them again to sort the feed's posts.

    ``features`` under ``out_dir`` is a Spark ML pipeline, ``model_centers`` a
    table of centre rows. One row per cluster: its documents, their summed squared
    distance and the feed's posts nearest to it; none without documents.
    """
    out = out_dir or work_dir(spark, "topic_model")
    schema = "cluster_id int, members long, sse double, feed_posts long, center array<double>"
    docs = materialize(status_documents(spark, tables_dir, resolve_reposts=True).select("status_id", "processed_text"), "topic_documents")
    if docs.isEmpty():
        return spark.createDataFrame([], schema)
    feature_path, center_path = storage.join(out, "features"), storage.join(out, "model_centers")
    feature_pipeline().fit(docs).save(feature_path)
    features = PipelineModel.load(feature_path)
    points = materialize(with_features(features.transform(docs)).select("status_id", "features"), "topic_features")
    _, trained = lloyd(points, _model(seeded_centers(points, k, seed, "status_id")))
    trained_at = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(int(c), "topics", trained_at, int(c), 0.0, center.tolist()) for c, center in zip(trained.cluster_ids, trained.centers)],
                          "center_id long, model_name string, trained_at timestamp, cluster_id int, weight double, center array<double>"
                          ).coalesce(1).write.parquet(center_path)

    saved = km.collect_model(spark.read.parquet(center_path))
    members = {r.cluster_id: r for r in km.with_assignment(points, saved).groupBy("cluster_id").agg(
        F.count("*").alias("n"), F.sum("distance").alias("sse")).collect()}
    posts = with_features(features.transform(filtered_posts(spark, tables_dir).select("message_id", "processed_text")))
    fed = {r.cluster_id: r["count"] for r in km.with_assignment(posts, saved).groupBy("cluster_id").count().collect()}
    return spark.createDataFrame([
        (int(c), members[c].n if c in members else 0, members[c].sse if c in members else 0.0, fed.get(c, 0), center.tolist())
        for c, center in zip(saved.cluster_ids, saved.centers)], schema)
