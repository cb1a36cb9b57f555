"""The stream's text preparation, step by step and as one filter.

Posts are the feed's messages, one per ``message_id``, decoded as UTF-8.
Cleaning: ``normalize_text`` -> ``split_tokens`` -> ``drop_url_tokens`` ->
``remove_stopwords``. The keyword filter looks at the raw text, so it runs
first and Catalyst evaluates the cleaning only for posts that pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import text as tx
from tidewatch.sources.feed import feed_posts
from tidewatch.sources.lexicon import Lexicons


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_posts(spark, tables_dir, ("message_id", "publish_ts", "data"))


def keyword_posts(spark: SparkSession, tables_dir: str, lex: Lexicons,
                  columns: tuple[str, ...] = ("message_id", "publish_ts", "data")) -> DataFrame:
    """Posts that carry a stream keyword as a whole, case-sensitive token."""
    return feed_posts(spark, tables_dir, columns, lambda text: tx.has_keyword_token(text, lex.stream_keywords))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _posts(spark, tables_dir).select("message_id", tx.normalize_text("text").alias("normalized"))


def split_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _posts(spark, tables_dir).select(
        "message_id", tx.split_tokens(tx.normalize_text("text")).alias("tokens"))


def drop_url_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _posts(spark, tables_dir).select(
        "message_id", tx.drop_url_tokens(tx.split_tokens(tx.normalize_text("text"))).alias("tokens"))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = Lexicons(spark, tables_dir)
    return _posts(spark, tables_dir).select(
        "message_id", tx.stream_tokens("text", lex.stopwords).alias("tokens"))


def keyword_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose raw text carries a keyword as a whole, case-sensitive token."""
    lex = Lexicons(spark, tables_dir)
    return keyword_posts(spark, tables_dir, lex).select("message_id", "publish_ts", "text")


def clean_filter_posts(posts: DataFrame, lex: Lexicons) -> DataFrame:
    """Keep keyword posts and pair each with its cleaned ``processed_text``."""
    return (posts.where(tx.has_keyword_token("text", lex.stream_keywords))
            .withColumn("processed_text", tx.processed_text("text", lex.stopwords)))


def stream_clean_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = Lexicons(spark, tables_dir)
    return keyword_posts(spark, tables_dir, lex).select(
        "message_id", "publish_ts", "text", tx.processed_text("text", lex.stopwords).alias("processed_text"))


def keyword_rule_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts on which the stream's token rule and the labelling substring rule differ."""
    lex = Lexicons(spark, tables_dir)
    posts = _posts(spark, tables_dir).where(F.col("text").isNotNull())
    flagged = posts.select(
        "message_id", "text",
        tx.has_keyword_token("text", lex.stream_keywords).alias("stream_match"),
        tx.has_keyword_substring(tx.clean_corpus_text("text"), lex.label_keywords).alias("label_match"))
    return flagged.where(F.col("stream_match") != F.col("label_match"))
