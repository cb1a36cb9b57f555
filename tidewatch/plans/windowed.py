"""Sliding-window batch queries over arrival time (60 s windows, 20 s slide).

Counts are computed per 20-second pane and then expanded to the three
windows containing each pane, so the expansion multiplies partial aggregates
rather than posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import text as tx
from tidewatch.operators import windows as win
from tidewatch.plans.digest import filtered_posts
from tidewatch.sources.feed import post_values
from tidewatch.sources.lexicon import Lexicons

WINDOW_SECONDS = 60
SLIDE_SECONDS = 20
TOP_HASHTAGS = 10


def sliding_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each filtered post with every window containing its arrival time."""
    posts = filtered_posts(spark, tables_dir).select("message_id", "publish_ts")
    return win.assign_windows(posts, "publish_ts", WINDOW_SECONDS, SLIDE_SECONDS).select(
        "message_id", "window_start", "window_end")


def window_hashtag_counts(posts: DataFrame, window_seconds: int = WINDOW_SECONDS,
                          slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """``(window_start, window_end, hashtag, occurrences)`` from posts with their ``hashtags``."""
    per_pane = (posts.select(win.floor_to("publish_ts", slide_seconds).alias("pane"),
                             F.explode("hashtags").alias("hashtag"))
                .groupBy("pane", "hashtag").agg(F.count("*").alias("n")))
    return (win.expand_panes(per_pane, "pane", window_seconds, slide_seconds)
            .groupBy("window_start", "window_end", "hashtag")
            .agg(F.sum("n").alias("occurrences")))


def ranked_hashtags(counts: DataFrame, top: int = TOP_HASHTAGS) -> DataFrame:
    """Top ``top`` per window by occurrences desc, then name; a group limit
    keeps at most ``top`` rows per window in every task before the shuffle."""
    w = Window.partitionBy("window_end").orderBy(F.desc("occurrences"), "hashtag")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .withColumn("rank", F.col("rank").cast("int")))


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window, the ten most used hashtags nested as the trending page reads them."""
    posts = post_values(spark, tables_dir, ("publish_ts",), keep=lambda text: text.contains("#"), hashtags=tx.text_hashtags)
    ranked = ranked_hashtags(window_hashtag_counts(posts))
    return (ranked.groupBy(F.col("window_end").alias("datetime"))
            .agg(F.array_sort(F.collect_list(F.struct("rank", F.col("hashtag").alias("name"),
                                                      "occurrences"))).alias("h"))
            .select("datetime", F.transform("h", lambda e: F.struct(
                e.getField("name").alias("name"),
                e.getField("occurrences").alias("occurrences"))).alias("hashtags")))


def empty_window_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window between the first and last holding a post, with post and
    keyword-post counts (zero where none)."""
    lex = Lexicons(spark, tables_dir)
    posts = post_values(spark, tables_dir, ("publish_ts",), matching=lambda text: tx.has_keyword_token(text, lex.stream_keywords))
    per_pane = (posts.groupBy(win.floor_to("publish_ts", SLIDE_SECONDS).alias("pane"))
                .agg(F.count("*").alias("posts"),
                     F.count_if("matching").alias("matching")))
    per_window = (win.expand_panes(per_pane, "pane", WINDOW_SECONDS, SLIDE_SECONDS)
                  .groupBy("window_start")
                  .agg(F.sum("posts").alias("posts"), F.sum("matching").alias("matching")))
    bounds = per_window.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).first()
    if bounds["lo"] is None:
        return per_window.select("window_start", F.col("window_start").alias("window_end"),
                                 "posts", "matching").where(F.lit(False))
    spine = win.window_spine(spark, bounds["lo"], bounds["hi"], SLIDE_SECONDS)
    return (spine.join(per_window, "window_start", "left")
            .select("window_start",
                    (F.col("window_start") + F.make_interval(secs=F.lit(WINDOW_SECONDS))).alias("window_end"),
                    F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
                    F.coalesce("matching", F.lit(0)).cast("long").alias("matching")))
