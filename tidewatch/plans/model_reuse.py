"""Models trained once and reused: a saved IDF, an offline k-means model,
and the online model carried across days with saved state.

The streaming digest refits IDF per window and starts from random centres;
these jobs replace both with models trained on the collected statuses and
saved as tables, so scores of a post no longer depend on the other posts of
its window.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel
from pyspark.sql import functions as F

from tidewatch.functions import text as tx
from tidewatch.operators import features as ft
from tidewatch.operators import fold as fd
from tidewatch.operators import kmeans as km
from tidewatch.operators.materialize import materialize
from tidewatch.plans.digest import DECAY, DIGEST_MODEL, counted_posts, filtered_posts
from tidewatch.plans.timeline import latest_statuses
from tidewatch.session import ship_package, work_dir
from tidewatch.sources.lexicon import Lexicons
from tidewatch.sources.tables import read_table

LLOYD_MAX_ROUNDS = 20


# --------------------------------------------------------------------------
# Saved IDF
# --------------------------------------------------------------------------

def status_documents(spark: SparkSession, tables_dir: str, resolve_reposts: bool) -> DataFrame:
    """One cleaned document per status (latest fetch).

    ``resolve_reposts`` takes a repost's original text when present.
    """
    lex = Lexicons(spark, tables_dir)
    text = F.coalesce("retweeted_status.full_text", "full_text") if resolve_reposts else F.col("full_text")
    docs = latest_statuses(read_table(spark, tables_dir, "timeline_statuses"), text.alias("text"))
    return docs.withColumn("processed_text", tx.processed_text("text", lex.stopwords))


def fit_idf(docs: DataFrame, num_features: int = ft.NUM_FEATURES) -> DataFrame:
    """``(bucket, df, idf)`` for all buckets over ``docs`` (with processed_text)."""
    with_tf = ft.with_term_frequencies(ft.tokenize(docs, "processed_text"), num_features=num_features)
    return ft.idf_table(with_tf.select("tf_entries"), "tf_entries", num_features)


def save_idf(idf: DataFrame, path: str) -> str:
    idf.select("bucket", "df", "idf").coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def load_idf(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("bucket int, df long, idf double").parquet(path)


def scored_with_saved_idf(spark: SparkSession, tables_dir: str, idf_path: str) -> DataFrame:
    """Filtered feed posts with TF-IDF features from the saved IDF."""
    vec = ft.idf_table_vector(load_idf(spark, idf_path))
    return ft.featurize(filtered_posts(spark, tables_dir), "processed_text", idf_vec=vec)



def train_and_save_idf(spark: SparkSession, tables_dir: str, out: str) -> str:
    path = os.path.join(out, "idf")
    return save_idf(fit_idf(status_documents(spark, tables_dir, resolve_reposts=False)), path)


def idf_model_reuse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit IDF on the statuses, save it, and score the feed with the saved table."""
    out = out_dir or work_dir(spark, "idf_model")
    idf_path = train_and_save_idf(spark, tables_dir, out)
    feats = scored_with_saved_idf(spark, tables_dir, idf_path)
    return ft.explode_entries(feats, ["message_id"], "features", "weight")


# --------------------------------------------------------------------------
# Online model carried day by day
# --------------------------------------------------------------------------

def day_batches(posts_tf: DataFrame) -> DataFrame:
    """Fold batches: one per UTC day of arrival."""
    day_start = F.date_trunc("day", "publish_ts")
    return posts_tf.select(day_start.alias("batch_start"),
                           (day_start + F.expr("INTERVAL 1 DAY")).alias("batch_end"), "message_id",
                           F.col("tf_entries").getField("bucket").alias("buckets"),
                           F.col("tf_entries").getField("tf").alias("counts"))


def daily_model(spark: SparkSession, tables_dir: str, work: str, idf_path: str,
                until_day: dt.date | None = None, model_name: str = DIGEST_MODEL) -> DataFrame:
    """Fold the saved model over the feed's days, saving state after each day.

    Re-running with the same ``work`` resumes after the last saved day;
    ``until_day`` stops after that day (the rest can follow in a later run).
    A day is an ordinary batch, so every day runs distributed.
    """
    batches = day_batches(counted_posts(spark, tables_dir))
    if until_day is not None:
        batches = batches.where(F.to_date("batch_start") <= F.lit(until_day))
    model = km.load_saved_model(spark, tables_dir, model_name)
    # One value per hash bucket, in order of bucket.
    idf = np.array([r.idf for r in load_idf(spark, idf_path).orderBy("bucket").collect()])
    fd.fold(spark, batches, model, work, decay=DECAY, idf=idf, max_rows_per_task=0)
    return fd.saved_models(spark, work).select(
        F.date_sub(F.to_date("batch_end"), 1).alias("day"), "cluster_id", "weight", "center")


def kmeans_model_reuse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "kmeans_model")
    idf_path = train_and_save_idf(spark, tables_dir, out)
    return daily_model(spark, tables_dir, os.path.join(out, "fold"), idf_path)


# --------------------------------------------------------------------------
# Offline Lloyd training
# --------------------------------------------------------------------------

def _round_in_task(centres: km.KMeansModel, previous: km.KMeansModel | None):
    """Assign the points of a task; yields the sums of each cluster per bucket, its
    members as bucket -1 and those that ``previous`` assigned elsewhere as bucket -2."""
    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, d = centres.k, centres.dim
        totals = np.zeros((k, d + 2))
        for part in parts:
            features = part.column("features")
            n, entries = len(features), pc.list_flatten(features)
            buckets, weights = (pc.struct_field(entries, i).to_numpy() for i in (0, 1))
            point = np.repeat(np.arange(n), pc.list_value_length(features).to_numpy())
            best, _ = fd.nearest(centres, n, point, buckets, weights, None)
            totals[:, :d] += np.bincount(best[point] * d + buckets, weights, k * d).reshape(k, d)
            totals[:, d + 1] += np.bincount(best, minlength=k)
            if previous is not None:
                changed = best != fd.nearest(previous, n, point, buckets, weights, None)[0]
                totals[:, d] += np.bincount(best, changed, k)
        j, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(j), pa.array(np.where(bucket < d, bucket, bucket - d - 2)), pa.array(totals[j, bucket])],
            names=["cluster", "bucket", "value"])
    return run


def _round(points: DataFrame, centres: km.KMeansModel, previous: km.KMeansModel | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Members and sums of each cluster, and how many points changed theirs; at most K x (d + 2) rows leave a task."""
    rows = points.select("features").mapInArrow(_round_in_task(centres, previous), "cluster long, bucket long, value double")
    totals = np.zeros((centres.k, centres.dim + 2))
    for r in rows.groupBy("cluster", "bucket").agg(F.sum("value").alias("value")).collect():
        totals[r.cluster, r.bucket] = r.value
    return totals[:, -1], totals[:, :-2], int(totals[:, -2].sum())


def lloyd(points: DataFrame, init: km.KMeansModel, max_rounds: int = LLOYD_MAX_ROUNDS):
    """Lloyd's algorithm over sparse ``features``; one Spark job per round.

    Each round assigns every point to its nearest centre (ties to the lowest
    id) and moves each centre to its members' mean (an empty cluster keeps
    its centre). It stops when no assignment changes or after
    ``max_rounds``. The same job that sums the members also counts, per row,
    whether the assignment under the current centres differs from the one
    under the previous centres, so no assignment is stored between rounds.

    Returns the centres the final assignment was made with, and the final
    (moved) centres.
    """
    ship_package(points.sparkSession)
    centres = init.copy()
    previous = None
    final_assign_model = centres
    for _ in range(max_rounds):
        counts, sums, changed = _round(points, centres, previous)
        if previous is not None and changed == 0:
            break
        moved = centres.copy()
        for j in range(moved.k):
            if counts[j] > 0:
                moved.centers[j] = sums[j] / counts[j]
        previous, final_assign_model, centres = centres, centres, moved
    return final_assign_model, centres


def corpus_kmeans_train(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        model_name: str = DIGEST_MODEL, max_rounds: int = LLOYD_MAX_ROUNDS) -> DataFrame:
    """Train k-means on the statuses' TF-IDF vectors and save it as centre rows."""
    out = out_dir or work_dir(spark, "corpus_kmeans")
    docs = status_documents(spark, tables_dir, resolve_reposts=True)
    feats = materialize(ft.featurize(docs, "processed_text").select("status_id", "features"),
                        "corpus_kmeans_features")
    # Every round reads all vectors: keep them in executor memory (spilling
    # to disk) while training; the written table stays the recovery source.
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        init = km.load_saved_model(spark, tables_dir, model_name)
        assign_model, final = lloyd(feats, init, max_rounds)
        assigned = km.with_assignment(feats, assign_model).select("cluster_id", "features")
        norms = (final.centers ** 2).sum(axis=1)
        stats = _member_stats(assigned, final, norms)
    finally:
        feats.unpersist()
    rows = []
    for j, c in enumerate(final.cluster_ids):
        members, sse = stats.get(int(c), (0, 0.0))
        rows.append((int(c), int(members), float(sse), [float(v) for v in final.centers[j]]))
    result = spark.createDataFrame(rows, "cluster_id int, members long, sse double, center array<double>")
    trained_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    saved = result.select(
        (F.col("cluster_id").cast("long")).alias("center_id"),
        F.lit(f"trained_{model_name}").alias("model_name"),
        F.lit(trained_at).cast("timestamp").alias("trained_at"),
        "cluster_id", F.col("members").cast("double").alias("weight"), "center")
    saved.coalesce(1).write.mode("errorifexists").parquet(os.path.join(out, "model_centers"))
    return result


def _member_stats(assigned: DataFrame, final: km.KMeansModel, norms: np.ndarray) -> dict:
    """Members and summed squared distance to the final centre, per cluster."""
    centres = km.constant(final.centers.tolist(), "array<array<double>>")
    norm_lit = km.constant([float(v) for v in norms], "array<double>")
    ids = km.constant([int(v) for v in final.cluster_ids], "array<int>")
    idx = F.array_position(ids, F.col("cluster_id")).cast("int")
    c = F.element_at(centres, idx)
    partial = F.aggregate("features", F.lit(0.0), lambda acc, e: acc + e.getField("weight") * (
        e.getField("weight") - F.lit(2.0) * F.element_at(c, e.getField("bucket") + 1)))
    dist = F.greatest(F.element_at(norm_lit, idx) + partial, F.lit(0.0))
    rows = (assigned.groupBy("cluster_id")
            .agg(F.count("*").alias("members"), F.sum(dist).alias("sse")).collect())
    return {int(r["cluster_id"]): (r["members"], r["sse"]) for r in rows}


# --------------------------------------------------------------------------
# Choosing a saved model
# --------------------------------------------------------------------------

def _spread(feats: DataFrame) -> float:
    """Mean squared distance of sparse ``features`` to their own mean."""
    squares = F.aggregate("features", F.lit(0.0), lambda acc, e: acc + e.getField("weight") * e.getField("weight"))
    n, norm = feats.agg(F.count("*"), F.sum(squares)).first()
    sums = ft.explode_entries(feats, [], "features", "weight").groupBy("bucket").agg(F.sum("weight").alias("s"))
    mean = sums.agg(F.sum(F.col("s") * F.col("s"))).first()[0]
    spread = ((norm or 0.0) - (mean or 0.0) / n) / n if n else 0.0
    # What rounding leaves of equal vectors is no spread.
    return spread if spread > 1e-12 * (norm or 0.0) / max(n, 1) else 0.0


def saved_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each saved model fits the current feed, one row per model.

    Posts are cleaned once, and weighed once for each size of centre. Only
    totals per cluster reach the driver.
    """
    models = [r.model_name for r in read_table(spark, tables_dir, "model_centers").select("model_name").distinct().collect()]
    tokens = materialize(ft.tokenize(filtered_posts(spark, tables_dir)).select("message_id", "tokens"), "post_tokens")
    by_size, rows = {}, []
    for name in sorted(models):
        model = km.load_saved_model(spark, tables_dir, name)
        d = model.centers.shape[1]
        if d not in by_size:
            counted = ft.with_term_frequencies(tokens, num_features=d)
            feats = materialize(ft.weigh(counted, num_features=d).select("features"), "model_features")
            by_size[d] = feats, _spread(feats)
        feats, spread = by_size[d]
        clusters = km.with_assignment(feats, model).groupBy("cluster_id").agg(
            F.count("*").alias("posts"), F.sum("distance").alias("distance")).collect()
        posts = sum(c.posts for c in clusters)
        distance = sum(c.distance for c in clusters) / posts if posts else None
        rows.append((name, d, model.k, len(clusters), max(c.posts for c in clusters) / posts if posts else None,
                     distance, 1 - distance / spread if spread else None))
    return spark.createDataFrame(rows, "model_name string, buckets int, clusters int, used_clusters int, "
                                       "largest_share double, mean_distance double, explained double")
