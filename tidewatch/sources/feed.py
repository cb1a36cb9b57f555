"""The feed as posts: one row per message id, payload decoded.

Redelivered messages repeat their ``message_id`` as identical rows, so one
row per id is kept. The de-duplication hash-partitions the feed by
``message_id``; later per-post aggregations (term counts, sparse vectors)
group by ``message_id`` plus other keys and reuse that partitioning without
another shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import decode_utf8
from tidewatch.sources.tables import read_table


def dedupe_messages(raw: DataFrame) -> DataFrame:
    """One row per message id; copies are identical, so any copy is the row."""
    return raw.dropDuplicates(["message_id"])


def posts_from_messages(raw: DataFrame, columns: tuple[str, ...] = (
        "message_id", "publish_ts", "event_ts", "author", "lang", "data")) -> DataFrame:
    """De-duplicate by message id and add the decoded ``text``."""
    return (dedupe_messages(raw.select(*columns))
            .withColumn("text", decode_utf8("data")))


def feed_posts(spark: SparkSession, tables_dir: str,
               columns: tuple[str, ...] = ("message_id", "publish_ts", "author", "data"),
               keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """Posts of the feed with only the columns a job needs (the scan prunes the rest).

    ``keep`` is a condition on the text. Copies of a message are identical, so
    it runs before they are merged, and only what passes is shuffled.
    """
    raw = read_table(spark, tables_dir, "feed_messages")
    return posts_from_messages(raw if keep is None else raw.where(keep(decode_utf8("data"))), columns)


def post_values(spark: SparkSession, tables_dir: str, columns: tuple[str, ...],
                keep: Callable[[Column], Column] | None = None, **values: Callable[[Column], Column]) -> DataFrame:
    """One row per message id with ``columns`` and what ``values`` compute from its text.

    Texts are read where they lie: only the computed values meet in the shuffle
    that merges copies of a message. ``keep`` is a condition on the text.
    """
    text = decode_utf8("data")
    raw = read_table(spark, tables_dir, "feed_messages")
    return dedupe_messages((raw if keep is None else raw.where(keep(text))).select(
        "message_id", *columns, *[f(text).alias(name) for name, f in values.items()]))


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query: every stored message decoded as UTF-8, copies included.

    Invalid sequences become U+FFFD; ``valid`` tells whether any replacement
    was needed (null for null data).
    """
    raw = read_table(spark, tables_dir, "feed_messages")
    return raw.select(
        "message_id",
        decode_utf8("data").alias("text"),
        F.is_valid_utf8(F.col("data").cast("string")).alias("valid"),
    )
