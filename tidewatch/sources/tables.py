"""Readers for the feed tables, each with a declared schema.

Declaring the schema avoids a footer scan per file at job start and pins the
types the jobs depend on. Readers select only the columns a job names, so the
Parquet scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("author", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("data", T.BinaryType()),
])

RETWEETED_STATUS = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("full_text", T.StringType()),
])

ENTITIES = T.StructType([
    T.StructField("hashtags", T.ArrayType(T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("stop", T.IntegerType()),
    ]))),
    T.StructField("user_mentions", T.ArrayType(T.StructType([
        T.StructField("screen_name", T.StringType()),
        T.StructField("user_id", T.LongType()),
    ]))),
])

TIMELINE_STATUSES = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweeted_status", RETWEETED_STATUS),
    T.StructField("entities", ENTITIES),
])

CORPUS_EXPORT = T.StructType([
    T.StructField("export_row_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("retweet", T.BooleanType()),
    T.StructField("hash_tags", T.StringType()),
    T.StructField("user_mentions", T.StringType()),
    T.StructField("tweet", T.StringType()),
])

LEXICON_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("lexicon", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

MODEL_CENTERS = T.StructType([
    T.StructField("center_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
])

CLUSTER_SNAPSHOTS = T.StructType([
    T.StructField("entity_key", T.LongType()),
    T.StructField("datetime", T.TimestampType()),
    T.StructField("clusters", T.ArrayType(T.StructType([
        T.StructField("cluster_id", T.DoubleType()),
        T.StructField("tweet", T.StringType()),
    ]))),
])

HASHTAG_SNAPSHOTS = T.StructType([
    T.StructField("entity_key", T.LongType()),
    T.StructField("datetime", T.TimestampType()),
    T.StructField("hashtags", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("occurrences", T.LongType()),
    ]))),
])

SCHEMAS = {
    "feed_messages": FEED_MESSAGES,
    "timeline_statuses": TIMELINE_STATUSES,
    "corpus_export": CORPUS_EXPORT,
    "lexicon_lines": LEXICON_LINES,
    "model_centers": MODEL_CENTERS,
    "cluster_snapshots": CLUSTER_SNAPSHOTS,
    "hashtag_snapshots": HASHTAG_SNAPSHOTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder ``tables_dir`` with its declared schema.

    All times of the feed are UTC: days, hours and minutes are cut in UTC,
    so the session time zone is pinned to UTC here.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
