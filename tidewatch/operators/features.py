"""Hashed TF-IDF features, kept sparse and computed inside each row.

Each post's term counts are built in the row itself, as a sorted
``array<struct<bucket:int, tf:double>>``, by higher-order functions: no
explode, no regrouping by post and no join back to the text. The only shuffle
of the feature stage is the document-frequency count, which is partially
aggregated in every task down to at most ``num_features`` rows. The fitted
IDF (one value per bucket, bounded by ``num_features``) then reaches every
task as the result of a scalar subquery, evaluated once per query.

Dense vectors are only built on request (``dense_from_sparse``): at feed
scale a dense 500-value vector per post would multiply memory for no gain.

Bucketing uses Spark's ``hash`` (Murmur3 x86 32-bit, seed 42, trailing bytes
mixed one by one), so ``pmod(hash(token), n)`` reproduces the bucket of the
classic MLlib HashingTF.

IDF is ``ln((m + 1) / (df + 1))`` with ``m`` documents and ``df`` the
documents using the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import explode_computed, feature_tokens

NUM_FEATURES = 500
# The IDF vector travels to every task; this bounds it.
MAX_FEATURES = 1 << 20

TF_TYPE = "array<struct<bucket:int,tf:double>>"
FEATURES_TYPE = "array<struct<bucket:int,weight:double>>"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check(num_features: int) -> None:
    if not 0 < num_features <= MAX_FEATURES:
        raise ValueError(f"num_features must be in 1..{MAX_FEATURES}")


def bucket_of(token: Column | str, num_features: int = NUM_FEATURES) -> Column:
    return F.pmod(F.hash(_c(token)), F.lit(num_features)).cast("int")


def tokenize(df: DataFrame, text_col: str = "processed_text", out: str = "tokens") -> DataFrame:
    """Lower-case and split at each white-space character (one empty token for '')."""
    return df.withColumn(out, feature_tokens(text_col))


def token_buckets(tokens: Column | str, num_features: int = NUM_FEATURES) -> Column:
    """The bucket of every token, in token order."""
    _check(num_features)
    return F.transform(_c(tokens), lambda t: bucket_of(t, num_features))


def last_places(sorted_buckets: Column | str) -> Column:
    """Where each bucket stands last in a sorted list, counted from 1."""
    b = _c(sorted_buckets)
    n = F.array_size(b)
    places = F.slice(F.sequence(F.lit(0), n), F.lit(2), n)
    return F.filter(places, lambda i: ~F.get(b, i - 1).eqNullSafe(F.get(b, i)))


def with_term_frequencies(docs: DataFrame, tokens_col: str = "tokens", out: str = "tf_entries",
                          num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``out`` (sorted term counts per bucket).

    Equal buckets stand together once sorted, so a document costs as much as it
    has tokens. The sorted list and the last places are projections of their own;
    the optimizer keeps them apart because later steps read them repeatedly.
    """
    counts = F.transform("_last", lambda at, i: F.struct(
        F.get("_buckets", at - 1).alias("bucket"),
        (at - F.coalesce(F.get("_last", i - 1), F.lit(0))).cast("double").alias("tf")))
    return (docs.withColumn("_buckets", F.sort_array(token_buckets(tokens_col, num_features)))
            .withColumn("_last", last_places("_buckets")).withColumn(out, counts).drop("_buckets", "_last"))


def term_frequencies(tokens: Column | str, num_features: int = NUM_FEATURES) -> Column:
    """Sorted ``(bucket, tf)`` entries of one document, repeats counted."""
    _check(num_features)
    buckets = F.transform(_c(tokens), lambda t: bucket_of(t, num_features))
    distinct = F.array_sort(F.array_distinct(buckets))
    return F.transform(distinct, lambda b: F.struct(
        b.alias("bucket"),
        F.size(F.filter(buckets, lambda x: x == b)).cast("double").alias("tf")))


def idf_vector(docs: DataFrame, tf_col: str = "tf_entries",
               num_features: int = NUM_FEATURES) -> Column:
    """IDF of every bucket, as an ``array<double>`` indexed by bucket.

    A scalar subquery over ``docs`` (one row per document): the document count
    and the per-bucket document frequencies are both partial aggregates, so
    the shuffle carries at most ``num_features`` rows per task.
    """
    return idf_table_vector(idf_table(docs, tf_col, num_features), num_features)


def idf_table(docs: DataFrame, tf_col: str = "tf_entries",
              num_features: int = NUM_FEATURES) -> DataFrame:
    """``(bucket, df, idf)`` for every bucket 0..n-1, buckets unused by any
    document included (df 0)."""
    _check(num_features)
    spark = docs.sparkSession
    m = docs.select(F.count("*")).scalar()
    dfs = (docs.select(explode_computed(F.col(tf_col).getField("bucket")).alias("bucket"))
           .where(F.col("bucket").isNotNull())
           .groupBy("bucket").agg(F.count("*").alias("df")))
    spine = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    return (spine.join(F.broadcast(dfs), "bucket", "left")
            .select("bucket", F.coalesce("df", F.lit(0)).cast("long").alias("df"))
            .withColumn("idf", F.log((m + F.lit(1)).cast("double") / (F.col("df") + 1))))


def idf_table_vector(idf: DataFrame, num_features: int = NUM_FEATURES) -> Column:
    """A stored ``(bucket, idf)`` table as an indexed vector (scalar subquery)."""
    _check(num_features)
    entries = idf.agg(F.array_sort(F.collect_list(
        F.struct(F.col("bucket").cast("int").alias("bucket"),
                 F.col("idf").cast("double").alias("idf")))).alias("v"))
    return entries.select(F.transform("v", lambda e: e.getField("idf"))).scalar()


def apply_idf(tf_entries: Column | str, idf_vec: Column) -> Column:
    """``weight = tf * idf(bucket)`` for each entry of a document."""
    return F.transform(_c(tf_entries), lambda e: F.struct(
        e.getField("bucket").alias("bucket"),
        (e.getField("tf") * F.element_at(idf_vec, e.getField("bucket") + 1)).alias("weight")))


def dense_from_sparse(features: Column | str, num_features: int = NUM_FEATURES,
                      value: str = "weight") -> Column:
    """Dense ``array<double>`` of length n from sparse entries (0.0 elsewhere)."""
    entries = _c(features)
    # Each value with the zeros before it, so that the work in lambdas follows the entries, not the buckets.
    before = F.concat(F.array(F.lit(-1)), entries.getField("bucket"))
    pieces = F.transform(F.concat(entries.getField("bucket"), F.array(F.lit(num_features))), lambda b, i: F.concat(
        F.array_repeat(F.lit(0.0), b - F.element_at(before, i + 1) - 1),
        F.slice(entries.getField(value), i + 1, 1)))
    return F.flatten(pieces)


def explode_entries(df: DataFrame, keys: Sequence[str], col: str, value: str) -> DataFrame:
    """Long form ``(keys..., bucket, value)`` of sparse entries."""
    return (df.select(*keys, explode_computed(col).alias("e")).where(F.col("e").isNotNull())
            .select(*keys, F.col("e.bucket").alias("bucket"), F.col(f"e.{value}").alias(value)))


def featurize(docs: DataFrame, text_col: str = "processed_text",
              num_features: int = NUM_FEATURES, idf_vec: Column | None = None) -> DataFrame:
    """Add ``tokens``, ``tf_entries`` and ``features`` (TF-IDF) to documents.

    Without ``idf_vec`` the IDF is fitted on ``docs`` themselves.
    """
    with_tf = with_term_frequencies(tokenize(docs, text_col), num_features=num_features)
    return weigh(with_tf, idf_vec, num_features)


def weigh(with_tf: DataFrame, idf_vec: Column | None = None,
          num_features: int = NUM_FEATURES) -> DataFrame:
    """Add TF-IDF ``features`` to documents that carry ``tf_entries``."""
    vec = idf_vec if idf_vec is not None else idf_vector(with_tf, "tf_entries", num_features)
    return (with_tf.withColumn("_idf", vec)
            .withColumn("features", apply_idf("tf_entries", F.col("_idf")))
            .drop("_idf"))
