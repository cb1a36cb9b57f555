"""Collected account timelines: flatten, merge refetches, profile accounts.

Statuses are fetched repeatedly, so most jobs first reduce the table to one
current row per ``status_id`` (the latest fetch). That reduction is a
partially aggregated ``max_by``, so it ships at most one row per status and
task. Per-account rankings use ``row_number`` with a limit, which Spark turns
into a group limit applied before and after the shuffle: a hot account
(a third of all rows) ships at most ``limit`` rows per task.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.entities import lower_items
from tidewatch.operators import versioned
from tidewatch.operators.materialize import materialize
from tidewatch.session import work_dir
from tidewatch.sources.csv_io import write_csv
from tidewatch.sources.lexicon import accounts_table
from tidewatch.sources.tables import read_table

PER_ACCOUNT_LIMIT = 1000


def _statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "timeline_statuses")


def distinct_fetches(statuses: DataFrame) -> DataFrame:
    """One row per (status_id, fetched_at); such rows are identical copies."""
    return statuses.dropDuplicates(["status_id", "fetched_at"])


def latest_statuses(statuses: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of the latest fetch of each status; only these are read and shuffled."""
    latest = F.max_by(F.struct(*columns), F.col("fetched_at"))
    return statuses.groupBy("status_id").agg(latest.alias("s")).select("status_id", "s.*")


def resolved_text(df: DataFrame) -> DataFrame:
    """``retweet`` and ``tweet``: a repost with original text takes that text."""
    is_rt = F.col("retweeted_status").isNotNull() & F.col("retweeted_status.full_text").isNotNull()
    return (df.withColumn("retweet", F.coalesce(is_rt, F.lit(False)))
            .withColumn("tweet", F.when(F.col("retweet"), F.col("retweeted_status.full_text"))
                        .otherwise(F.col("full_text"))))


def hashtag_texts():
    """entities.hashtags[].text in stored order; empty when there are none."""
    return F.coalesce(F.col("entities.hashtags.text"), F.array().cast("array<string>"))


def mention_names():
    """entities.user_mentions[].screen_name in stored order; empty when there are none."""
    return F.coalesce(F.col("entities.user_mentions.screen_name"), F.array().cast("array<string>"))


def resolve_repost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (resolved_text(distinct_fetches(_statuses(spark, tables_dir)))
            .select("status_id", "fetched_at", "retweet", "tweet"))


def extract_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = distinct_fetches(_statuses(spark, tables_dir))
    return s.select("status_id", "fetched_at", hashtag_texts().alias("hash_tags"))


def extract_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = distinct_fetches(_statuses(spark, tables_dir))
    return s.select("status_id", "fetched_at", mention_names().alias("user_mentions"))


def timeline_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = resolved_text(distinct_fetches(_statuses(spark, tables_dir)))
    return s.select("status_id", "fetched_at", "account", "retweet",
                    hashtag_texts().alias("hash_tags"), mention_names().alias("user_mentions"),
                    "tweet")


# --------------------------------------------------------------------------
# Merge of refetches (an upsert target)
# --------------------------------------------------------------------------

MERGED_COLUMNS = ("status_id", "account", "created_at", "fetched_at", "first_fetched_at",
                  "fetches", "is_repost", "full_text")


def merge_latest(batch: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge raw statuses into the merged table, the latest fetch winning.

    ``current`` is an earlier result of this function; merging is associative,
    so upserting batches one by one equals merging their union at once.
    """
    as_merged = batch.select(
        "status_id", "account", "created_at", "fetched_at",
        F.col("fetched_at").alias("first_fetched_at"), F.lit(1).cast("long").alias("fetches"),
        F.col("retweeted_status").isNotNull().alias("is_repost"), "full_text")
    rows = as_merged if current is None else as_merged.unionByName(current.select(*MERGED_COLUMNS))
    latest = F.max_by(F.struct("account", "created_at", "fetched_at", "is_repost", "full_text"),
                      F.col("fetched_at"))
    return (rows.groupBy("status_id")
            .agg(latest.alias("s"), F.min("first_fetched_at").alias("first_fetched_at"),
                 F.sum("fetches").alias("fetches"))
            .select("status_id", "s.account", "s.created_at", "s.fetched_at", "first_fetched_at",
                    "fetches", "s.is_repost", "s.full_text"))


def upsert_statuses(spark: SparkSession, table_dir: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw statuses into the merged table at ``table_dir``."""
    return versioned.upsert(spark, table_dir, batch, merge_latest)


def timeline_merge_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per status with fetch statistics, via the upsert table."""
    table = os.path.join(work_dir(spark, "statuses"), "statuses")
    return upsert_statuses(spark, table, _statuses(spark, tables_dir))


# --------------------------------------------------------------------------
# Watched accounts
# --------------------------------------------------------------------------

def watched_latest(spark: SparkSession, tables_dir: str, *columns: Column | str) -> DataFrame:
    """``account`` and ``columns`` of the latest statuses of watched accounts (lexicon is small: broadcast)."""
    watched = F.broadcast(accounts_table(spark, tables_dir))
    return latest_statuses(_statuses(spark, tables_dir), "account", *columns).join(watched, "account", "left_semi")


def newest_per_account(df: DataFrame, limit: int = PER_ACCOUNT_LIMIT) -> DataFrame:
    w = Window.partitionBy("account").orderBy(F.desc("created_at"), F.desc("status_id"))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)


def account_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watched account's newest 1,000 statuses, ranked."""
    ranked = newest_per_account(watched_latest(spark, tables_dir, "created_at"))
    return ranked.select("account", "status_id", "created_at", F.col("rank").cast("int"))


def timeline_corpus_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collection job: watched accounts' newest statuses as the raw corpus,
    written as CSV with a header (lists serialised as JSON text)."""
    original = F.col("retweeted_status.full_text").alias("original")
    rows = newest_per_account(watched_latest(
        spark, tables_dir, "created_at", "full_text", original, hashtag_texts().alias("hash_tags"), mention_names().alias("user_mentions")))
    rows = materialize(rows.select("status_id", "account", "created_at", F.col("original").isNotNull().alias("retweet"),
                                   "hash_tags", "user_mentions", F.coalesce("original", "full_text").alias("tweet")), "timeline_corpus")
    out = out_dir or work_dir(spark, "timeline_corpus")
    write_csv(rows.select("account", "retweet", "hash_tags", "user_mentions", "tweet"),
              os.path.join(out, "tweets_data"))
    return rows


def top_hashtags_per_account(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    s = watched_latest(spark, tables_dir, lower_items(hashtag_texts()).alias("tags"))
    counts = (s.select("account", F.explode("tags").alias("hashtag"))
              .where(F.col("hashtag").isNotNull())
              .groupBy("account", "hashtag").agg(F.count("*").alias("occurrences")))
    w = Window.partitionBy("account").orderBy(F.desc("occurrences"), "hashtag")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("account", F.col("rank").cast("int"), "hashtag", "occurrences"))


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str, min_statuses: int = 2) -> DataFrame:
    """Pairs of different hashtags in the same status, counted over statuses.

    Pairs are formed inside each status from its own distinct hashtags (a
    handful), then counted with a partially aggregated group-by.
    """
    tags = F.array_sort(F.array_distinct(lower_items(hashtag_texts())))
    s = latest_statuses(_statuses(spark, tables_dir), tags.alias("tags")).where(F.size("tags") >= 2)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("tags") - 1),
        lambda i: F.transform(F.slice("tags", i + 1, F.size("tags")),
                              lambda b: F.struct(F.element_at("tags", i).alias("tag_a"),
                                                 b.alias("tag_b")))))
    return (s.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")
            .groupBy("tag_a", "tag_b").agg(F.count("*").alias("statuses"))
            .where(F.col("statuses") >= min_statuses))


def mention_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    targets = F.array_distinct(lower_items(mention_names()))
    s = latest_statuses(_statuses(spark, tables_dir), "account", "created_at", targets.alias("targets"))
    e = (s.select(F.col("account").alias("source"), "created_at", F.explode("targets").alias("target"))
         .where(F.col("target") != F.lower("source")))
    return e.groupBy("source", "target").agg(F.count("*").alias("statuses"),
                                             F.min("created_at").alias("first_at"))


def account_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: statuses, reposts, distinct hashtags and mentions, time range.

    Distinct counts go through (account, item) pairs rather than per-account
    lists, so a hot account never becomes one large in-memory group.
    """
    unique = lambda items: F.array_distinct(lower_items(items))
    # Three counts read these rows, which are written once.
    s = materialize(latest_statuses(
        _statuses(spark, tables_dir), "account", "created_at", F.col("retweeted_status").isNotNull().alias("repost"),
        unique(hashtag_texts()).alias("tags"), unique(mention_names()).alias("names")), "status_entities")
    base = s.groupBy("account").agg(
        F.count("*").alias("statuses"),
        F.count_if("repost").alias("reposts"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"))

    def distinct_count(items, name):
        return (s.select("account", F.explode(items).alias("item"))
                .where(F.col("item").isNotNull())
                .distinct().groupBy("account").agg(F.count("*").alias(name)))

    tags = distinct_count("tags", "distinct_hashtags")
    ments = distinct_count("names", "distinct_mentions")
    return (base.join(tags, "account", "left").join(ments, "account", "left")
            .select("account", "statuses", "reposts",
                    F.coalesce("distinct_hashtags", F.lit(0)).cast("long").alias("distinct_hashtags"),
                    F.coalesce("distinct_mentions", F.lit(0)).cast("long").alias("distinct_mentions"),
                    "first_created", "last_created"))


def repost_original_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _statuses(spark, tables_dir)
    s = latest_statuses(raw, "account", F.struct("retweeted_status.status_id", "retweeted_status.author").alias("retweeted_status")).where(F.col("retweeted_status.status_id").isNotNull())
    per_original = s.groupBy(F.col("retweeted_status.status_id").alias("original_id")).agg(
        F.min_by(F.col("retweeted_status.author"), F.col("status_id")).alias("author"),
        F.count("*").alias("reposts"),
        F.count_distinct("account").alias("accounts"))
    known = raw.select(F.col("status_id").alias("original_id")).distinct() \
        .withColumn("in_table", F.lit(True))
    return (per_original.join(known, "original_id", "left")
            .select("original_id", "author", "reposts", "accounts",
                    F.coalesce("in_table", F.lit(False)).alias("in_table")))
