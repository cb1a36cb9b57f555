"""Feed health and volume: validation, lateness, volume, authors, copies.

All are group-bys over the de-duplicated feed with map-side partial
aggregation, so a hot key (the relay account, a repeated bulletin text, a
trending tag) is combined inside each task before the shuffle. Distinct
counts are planned by Spark as two-level aggregations over (group, value)
pairs, which stay bounded per task as well.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import text as tx
from tidewatch.session import work_dir
from tidewatch.sources.feed import feed_posts, post_values
from tidewatch.sources.lexicon import Lexicons
from tidewatch.sources.tables import read_table

ALLOWED_DELAY_SECONDS = 60


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_messages")


def messages_with_copies(raw: DataFrame) -> DataFrame:
    """One row per message id with the number of stored copies."""
    cols = [c for c in raw.columns if c != "message_id"]
    return (raw.groupBy("message_id")
            .agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in cols]))


# --------------------------------------------------------------------------
# Validation
# --------------------------------------------------------------------------

def quarantine_reason(data: str = "data", text: str = "text"):
    d, t = F.col(data), F.col(text)
    return (F.when(d.isNull(), F.lit("null_data"))
            .when(F.octet_length(d) == 0, F.lit("empty_data"))
            .when(~F.is_valid_utf8(d.cast("string")), F.lit("invalid_utf8"))
            .when(t.rlike(f"^{tx.UNICODE_WS_CLASS}+$"), F.lit("blank_text")))


def validated_messages(raw: DataFrame) -> DataFrame:
    m = messages_with_copies(raw.select("message_id", "publish_ts", "author", "data"))
    m = m.withColumn("text", tx.decode_utf8("data")).withColumn("reason", quarantine_reason())
    return m.select("message_id", "publish_ts", "author", "text",
                    F.col("reason").isNull().alias("usable"), "reason", "copies")


def feed_ingest_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split usable posts from quarantined messages, one row per message id.

    Usable posts go to ``<out>/clean``, quarantined ones with their reason to
    ``<out>/quarantine``; the validated rows are written once and both tables
    are filtered from that write.
    """
    out = out_dir or work_dir(spark, "feed_validate")
    all_path = os.path.join(out, "validated")
    rows = validated_messages(_raw(spark, tables_dir))
    rows.write.mode("errorifexists").parquet(all_path)
    validated = spark.read.schema(rows.schema).parquet(all_path)
    validated.where("usable").drop("reason").write.mode("errorifexists").parquet(os.path.join(out, "clean"))
    validated.where("NOT usable").write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    return validated


def late_message_report(spark: SparkSession, tables_dir: str,
                        allowed_delay_seconds: int = ALLOWED_DELAY_SECONDS) -> DataFrame:
    m = (_raw(spark, tables_dir).select("message_id", "event_ts", "publish_ts")
         .where(F.col("event_ts").isNotNull()).dropDuplicates(["message_id"]))
    lateness = (F.unix_micros("publish_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    return (m.withColumn("lateness_seconds", lateness)
            .where(F.col("lateness_seconds") > allowed_delay_seconds)
            .withColumn("event_minute", F.date_trunc("minute", "event_ts")))


# --------------------------------------------------------------------------
# Volume and authors
# --------------------------------------------------------------------------

def feed_volume_timeseries(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = Lexicons(spark, tables_dir)
    # The texts are judged where they lie, so that none is shuffled.
    m = messages_with_copies(_raw(spark, tables_dir).select(
        "message_id", "publish_ts", "author", tx.has_keyword_token(tx.decode_utf8("data"), lex.stream_keywords).alias("matches")))
    return (m.groupBy(F.date_trunc("minute", "publish_ts").alias("minute"))
            .agg(F.sum("copies").alias("rows"),
                 F.count("*").alias("posts"),
                 F.count_if("matches").alias("matching"),
                 F.count_distinct("author").alias("authors")))


def author_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = Lexicons(spark, tables_dir)
    posts = feed_posts(spark, tables_dir, ("message_id", "author", "data"))
    total = posts.select(F.count("*")).scalar()
    return (posts.groupBy("author")
            .agg(F.count("*").alias("posts"),
                 F.count_if(tx.has_keyword_token("text", lex.stream_keywords)).alias("matching"),
                 F.count_distinct("text").alias("distinct_texts"))
            .withColumn("share", F.col("posts") / total.cast("double")))


def duplicate_post_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = feed_posts(spark, tables_dir, ("message_id", "publish_ts", "author", "data"))
    posts = posts.where(F.col("text").isNotNull() & (F.col("text") != ""))
    return (posts.groupBy("text")
            .agg(F.count("*").alias("posts"), F.count_distinct("author").alias("authors"),
                 F.min("publish_ts").alias("first_seen"), F.max("publish_ts").alias("last_seen"))
            .where(F.col("posts") >= 2))


def keyword_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per day and keyword, with the change from the previous calendar day.

    Every (day, keyword) pair of a day holding any post is present: each day
    row expands the (small, literal) keyword list, no join needed.
    """
    lex = Lexicons(spark, tables_dir)
    keywords = lex.stream_keywords
    posts = post_values(spark, tables_dir, ("publish_ts",), lambda text: tx.has_keyword_token(text, keywords),
                        keywords=lambda text: tx.keyword_tokens(text, keywords))
    hits = (posts.select(F.to_date("publish_ts").alias("day"), F.explode("keywords").alias("keyword"))
            .groupBy("day", "keyword").agg(F.count("*").alias("hits")))
    days = _raw(spark, tables_dir).select(F.to_date("publish_ts").alias("day")).distinct()
    grid = days.select("day", F.explode(F.array(*[F.lit(k) for k in keywords])
                                        if keywords else F.array().cast("array<string>")).alias("keyword"))
    counts = (grid.join(hits, ["day", "keyword"], "left")
              .select("day", "keyword", F.coalesce("hits", F.lit(0)).cast("long").alias("posts")))
    w = Window.partitionBy("keyword").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_posts = F.lag("posts").over(w)
    first_day = F.min("day").over(Window.partitionBy("keyword"))
    change = (F.when(F.col("day") == first_day, F.lit(None).cast("long"))
              .when(prev_day == F.date_sub("day", 1), F.col("posts") - prev_posts)
              .otherwise(F.col("posts")))
    return counts.select("day", "keyword", "posts", change.alias("change"))


# --------------------------------------------------------------------------
# Sketches
# --------------------------------------------------------------------------

def approx_distinct_authors_per_hour(spark: SparkSession, tables_dir: str,
                                     relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct authors per arrival hour (copies and nulls add nothing)."""
    raw = _raw(spark, tables_dir).select("publish_ts", "author")
    return (raw.groupBy(F.date_trunc("hour", "publish_ts").alias("hour"))
            .agg(F.approx_count_distinct("author", relative_sd).alias("distinct_authors")))


def approx_top_hashtags(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` most frequent hashtags of the feed, and all that make up a hundredth of its hashtags.

    Counts are combined in every task before the shuffle, so the shuffle
    carries one row per (task, hashtag); the estimates are exact, which is
    within the allowed over-count.
    """
    posts = post_values(spark, tables_dir, (), keep=lambda text: text.contains("#"), hashtags=tx.text_hashtags)
    # The row without a hashtag is the total.
    counts = posts.select(F.explode("hashtags").alias("hashtag")).rollup("hashtag").agg(F.count("*").alias("est"))
    # At most a hundred hashtags can make up a hundredth each, so ranks are given to few rows.
    few = counts.orderBy(F.desc("est"), F.col("hashtag").asc_nulls_first()).limit(1 + max(top, 100))
    ranked = few.withColumn("all", F.max("est").over(Window.partitionBy())).where(F.col("hashtag").isNotNull()).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("est"), "hashtag")))
    return (ranked.where((F.col("rank") <= top) | (100 * F.col("est") >= F.col("all")))
            .select("rank", "hashtag", "est"))


QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_token_count_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 99th percentile of cleaned token counts per arrival day."""
    lex = Lexicons(spark, tables_dir)
    posts = post_values(spark, tables_dir, ("publish_ts",), lambda text: tx.has_keyword_token(text, lex.stream_keywords),
                        n=lambda text: F.size(tx.stream_tokens(text, lex.stopwords)).cast("long"))
    per_day = (posts.select(F.to_date("publish_ts").alias("day"), "n")
               .groupBy("day")
               .agg(F.percentile_approx("n", list(QUANTILES), accuracy).alias("v")))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return (per_day.select("day", F.posexplode("v").alias("i", "value"))
            .select("day", F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("long")))


def keyword_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day, pairs of different stream keywords carried by the same
    post (whole-token rule), with the number of posts carrying both.

    Pairs are formed inside each post from its own distinct keywords (a
    handful at most) and counted with a partially aggregated group-by.
    """
    lex = Lexicons(spark, tables_dir)
    posts = post_values(spark, tables_dir, ("publish_ts",), lambda text: tx.has_keyword_token(text, lex.stream_keywords),
                        k=lambda text: F.array_sort(tx.keyword_tokens(text, lex.stream_keywords)))
    p = posts.select(F.to_date("publish_ts").alias("day"), "k").where(F.size("k") >= 2)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("k") - 1),
        lambda i: F.transform(F.slice("k", i + 1, F.size("k")),
                              lambda b: F.struct(F.element_at("k", i).alias("keyword_a"),
                                                 b.alias("keyword_b")))))
    return (p.select("day", tx.explode_computed(pairs).alias("pair")).where(F.col("pair").isNotNull())
            .groupBy("day", F.col("pair.keyword_a").alias("keyword_a"), F.col("pair.keyword_b").alias("keyword_b"))
            .agg(F.count("*").alias("posts")))
