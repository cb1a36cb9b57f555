"""Leads for analysts: hosts that posts link to, authors that suddenly flood
the feed, and words that would make good keywords."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import text as tx
from tidewatch.operators.materialize import materialize
from tidewatch.sources.feed import feed_posts
from tidewatch.sources.lexicon import Lexicons
from tidewatch.sources.tables import read_table

LINK_PATTERN = r"(?i)https?://([^ \t\n\x0B\f\r]*)"
_TRAILING_MARKS = r"(?<![^\p{L}\p{Nd}])[^\p{L}\p{Nd}]++\z"


def link_hosts(text: Column | str) -> Column:
    """Distinct hosts of the http and https links in a text, lower-cased,
    without user names, ports and trailing marks."""
    def host(link: Column) -> Column:
        place = F.regexp_extract(link, r"\A[^/?#]*", 0)
        place = F.substring_index(F.substring_index(place, "@", -1), ":", 1)
        return F.regexp_replace(F.lower(place), _TRAILING_MARKS, "")

    hosts = F.transform(F.regexp_extract_all(text, F.lit(LINK_PATTERN), 1), host)
    return F.array_distinct(F.filter(hosts, lambda h: h != ""))


def shared_link_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts that posts link to, with the posts, keyword posts and authors sharing them."""
    keywords = Lexicons(spark, tables_dir).stream_keywords
    posts = feed_posts(spark, tables_dir, ("message_id", "publish_ts", "author", "data"), lambda text: text.rlike(LINK_PATTERN))
    links = posts.select("publish_ts", "author", tx.has_keyword_token("text", keywords).alias("matches"),
                         tx.explode_computed(link_hosts("text")).alias("host")).where("host is not null")
    return links.groupBy("host").agg(
        F.count("*").alias("posts"), F.count_if("matches").alias("matching"), F.count_distinct("author").alias("authors"),
        F.min("publish_ts").alias("first_seen"), F.max("publish_ts").alias("last_seen"))


def author_burst_hours(spark: SparkSession, tables_dir: str, least_posts: int = 5, times_usual: int = 3) -> DataFrame:
    """Hours in which an author posts at least ``times_usual`` times their hourly
    rate since the feed began, and at least ``least_posts`` posts."""
    raw = read_table(spark, tables_dir, "feed_messages")
    hour = F.date_trunc("hour", "publish_ts")
    begin = raw.agg(F.min(hour)).scalar()
    hourly = (raw.where("author is not null").select("message_id", "author", hour.alias("hour")).dropDuplicates(["message_id"])
              .groupBy("author", "hour").agg(F.count("*").alias("posts")))
    # At most one row per hour for each author, whatever the author posts.
    before = Window.partitionBy("author").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    rated = hourly.select("author", "hour", "posts", F.coalesce(F.sum("posts").over(before), F.lit(0)).alias("earlier"),
                          F.expr("unix_seconds(hour)").alias("at"), F.unix_seconds(begin).alias("begin"))
    hours = (F.col("at") - F.col("begin")) / 3600
    return (rated.withColumn("hours", hours.cast("long"))
            .where((F.col("hours") >= 1) & (F.col("posts") >= least_posts)
                   & (F.col("posts") * F.col("hours") >= times_usual * F.col("earlier")))
            .select("author", "hour", "posts", (F.col("earlier") / F.col("hours")).alias("usual_rate")))


def keyword_candidates(spark: SparkSession, tables_dir: str, top: int = 50) -> DataFrame:
    """The tokens most over-represented in texts that carry a keyword, by their
    log-likelihood ratio; known keywords are left out."""
    lex = Lexicons(spark, tables_dir)
    texts = (read_table(spark, tables_dir, "feed_messages").select(tx.decode_utf8("data").alias("text"))
             .where("text is not null").distinct())
    # The empty token, which no text has, stands for the text itself.
    tokens = F.array_distinct(F.concat(F.array(F.lit("")), tx.stream_tokens("text", lex.stopwords)))
    counts = materialize(
        texts.select(tx.has_keyword_token("text", lex.stream_keywords).alias("matches"), tx.explode_computed(tokens).alias("token"))
        .groupBy("token").agg(F.count_if("matches").alias("a"), F.count_if(~F.col("matches")).alias("b")), "token_texts")
    whole = counts.where("token = ''").first()
    m, o = (whole.a, whole.b) if whole else (0, 0)
    known = lex.label_keywords
    found = counts.where((F.col("token") != "") & (F.col("a") * o > F.col("b") * m) & (F.lit(m * o) > 0))
    if known:
        found = found.where(~F.col("token").isin(known))

    def part(n: Column, row: int, column: Column) -> Column:
        return F.when(n > 0, n * F.log(n * float(m + o) / (column * float(row)))).otherwise(0.0)

    a, b = F.col("a"), F.col("b")
    score = 2 * (part(a, m, a + b) + part(b, o, a + b) + part(m - a, m, m + o - a - b) + part(o - b, o, m + o - a - b))
    order = [F.desc(F.round("score", 6)), F.asc("token")]
    best = found.withColumn("score", score).orderBy(*order).limit(top)
    # Ranks over the at most ``top`` rows left.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "token", a.alias("matching_texts"),
                       b.alias("other_texts"), "score")
