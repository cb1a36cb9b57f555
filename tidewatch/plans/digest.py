"""The batch topic digest: features, one model step and representatives.

The whole feed is one batch: keyword posts are cleaned and featurised (500
hashed buckets, IDF over all filtered posts), a saved online k-means model
takes one decayed step, and the post nearest each updated centre represents
its cluster. Every stage is also exposed as its own query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import text as tx
from tidewatch.operators import features as ft
from tidewatch.operators import kmeans as km
from tidewatch.operators.materialize import materialize
from tidewatch.plans.stream_text import keyword_posts
from tidewatch.sources.lexicon import Lexicons
from tidewatch.sources.tables import read_table

DIGEST_MODEL = "corpus_k5_d500"
WIDE_MODEL = "corpus_k8_d500"
MAX_CLUSTERS_EMITTED = 5
DECAY = 0.5


def filtered_posts(spark: SparkSession, tables_dir: str, lex: Lexicons | None = None) -> DataFrame:
    lex = lex or Lexicons(spark, tables_dir)
    return keyword_posts(spark, tables_dir, lex).select(
        "message_id", "publish_ts", "text", tx.processed_text("text", lex.stopwords).alias("processed_text"))


def counted_posts(spark: SparkSession, tables_dir: str,
                  num_features: int = ft.NUM_FEATURES, columns: tuple[str, ...] = ("text", "tokens")) -> DataFrame:
    """Filtered posts with ``columns`` and ``tf_entries``, written once.

    Cleaning is the costly per-post work; the IDF needs a pass over all
    posts before any weight exists, so the term counts are written once and
    both the IDF and the weights read the written table.
    """
    docs = ft.with_term_frequencies(ft.tokenize(filtered_posts(spark, tables_dir)),
                                    num_features=num_features)
    return materialize(docs.select("message_id", "publish_ts", *columns, "tf_entries"),
                       "term_counts")


def filtered_features(spark: SparkSession, tables_dir: str,
                      num_features: int = ft.NUM_FEATURES) -> DataFrame:
    """Filtered posts with ``tokens``, ``tf_entries`` and TF-IDF ``features``."""
    return ft.weigh(counted_posts(spark, tables_dir, num_features), num_features=num_features)


# --------------------------------------------------------------------------
# Feature queries
# --------------------------------------------------------------------------

def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.tokenize(filtered_posts(spark, tables_dir)).select("message_id", "tokens")


def hashing_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = ft.with_term_frequencies(ft.tokenize(filtered_posts(spark, tables_dir)))
    return ft.explode_entries(docs, ["message_id"], "tf_entries", "tf")


def idf_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.idf_table(counted_posts(spark, tables_dir).select("tf_entries"))


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.explode_entries(filtered_features(spark, tables_dir), ["message_id"], "features", "weight")


def to_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filtered_features(spark, tables_dir).select(
        "message_id", ft.dense_from_sparse("features").alias("features"))


# --------------------------------------------------------------------------
# Clustering queries
# --------------------------------------------------------------------------

def kmeans_assign(spark: SparkSession, tables_dir: str, model_name: str = DIGEST_MODEL) -> DataFrame:
    """Nearest centre of a saved model for every filtered post."""
    model = km.load_saved_model(spark, tables_dir, model_name)
    return km.with_assignment(filtered_features(spark, tables_dir), model).select(
        "message_id", "cluster_id", "distance")


def _stepped(spark: SparkSession, tables_dir: str, model_name: str):
    """Features from one pass over the feed, and the model after one step."""
    feats = filtered_features(spark, tables_dir).select("message_id", "text", "features")
    model = km.load_saved_model(spark, tables_dir, model_name)
    return feats, km.update(feats, model, DECAY, "points")


def kmeans_update(spark: SparkSession, tables_dir: str, model_name: str = DIGEST_MODEL) -> DataFrame:
    """The saved model after one decayed step over all filtered posts."""
    model = km.load_saved_model(spark, tables_dir, model_name)
    new = km.update(filtered_features(spark, tables_dir), model, DECAY, "points")
    return new.to_df(spark)


def centroid_distance(spark: SparkSession, tables_dir: str, model_name: str = DIGEST_MODEL) -> DataFrame:
    feats, model = _stepped(spark, tables_dir, model_name)
    return km.with_assignment(feats, model).select("message_id", "cluster_id", "distance")


def cluster_representatives(spark: SparkSession, tables_dir: str,
                            model_name: str = DIGEST_MODEL) -> DataFrame:
    feats, model = _stepped(spark, tables_dir, model_name)
    return km.representatives(km.with_assignment(feats, model))


def cluster_posts(spark: SparkSession, tables_dir: str, model_name: str = DIGEST_MODEL,
                  max_clusters: int = MAX_CLUSTERS_EMITTED) -> DataFrame:
    """Flagship batch digest: each cluster's most central post, at most five."""
    return km.limit_per_group(cluster_representatives(spark, tables_dir, model_name), max_clusters)


def limit_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digest over the eight-cluster model, capped at the five lowest ids."""
    return cluster_posts(spark, tables_dir, WIDE_MODEL, MAX_CLUSTERS_EMITTED)


def kmeans_split_dying(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved model after its dead-centre guard, computed per model in Spark."""
    m = read_table(spark, tables_dir, "model_centers")
    per_model = Window.partitionBy("model_name")
    heavy_first = per_model.orderBy(F.desc("weight"), "cluster_id")
    light_first = per_model.orderBy("weight", "cluster_id")
    whole = heavy_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    whole_light = light_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    t = (m.withColumn("max_w", F.max("weight").over(per_model))
         .withColumn("min_w", F.min("weight").over(per_model))
         .withColumn("largest", F.first("cluster_id").over(whole))
         .withColumn("heavy_center", F.first("center").over(whole))
         .withColumn("smallest", F.first("cluster_id").over(whole_light)))
    do_split = F.col("min_w") < F.lit(km.DYING_RATIO) * F.col("max_w")
    is_large = do_split & (F.col("cluster_id") == F.col("largest"))
    is_small = do_split & (F.col("cluster_id") == F.col("smallest")) & ~is_large

    def offset(x):
        return F.lit(km.SPLIT_OFFSET) * F.greatest(F.abs(x), F.lit(1.0))

    center = (F.when(is_large, F.transform("heavy_center", lambda x: x + offset(x)))
              .when(is_small, F.transform("heavy_center", lambda x: x - offset(x)))
              .otherwise(F.col("center")))
    weight = F.when(is_large | is_small, (F.col("max_w") + F.col("min_w")) / 2.0).otherwise(F.col("weight"))
    return t.select("model_name", "cluster_id", weight.alias("weight"), center.alias("center"),
                    (is_large | is_small).alias("split"))


def cluster_top_terms(spark: SparkSession, tables_dir: str, model_name: str = DIGEST_MODEL,
                      top: int = 5) -> DataFrame:
    """The five heaviest tokens of each cluster's posts under a saved model.

    A token weighs its count times the IDF of its bucket; since the IDF is
    per bucket, a cluster's weight of a token is its total count in the
    cluster times that IDF, so counts are aggregated first (partial
    aggregation absorbs hot tokens) and weighted once per (cluster, token).
    """
    model = km.load_saved_model(spark, tables_dir, model_name)
    docs = counted_posts(spark, tables_dir)
    idf = ft.idf_vector(docs)
    assigned = km.with_assignment(ft.weigh(docs, idf), model)
    counts = (assigned.select("cluster_id", tx.explode_computed("tokens").alias("token"))
              .where(F.length("token") > 0).groupBy("cluster_id", "token").agg(F.count("*").alias("n")))
    weighted = counts.withColumn("weight", F.col("n") * F.element_at(idf, ft.bucket_of("token") + 1))
    w = Window.partitionBy("cluster_id").orderBy(F.desc("weight"), "token")
    return (weighted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("cluster_id", F.col("rank").cast("int"), "token", "weight"))
