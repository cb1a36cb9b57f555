"""What trended over any span of hours, from small stored summaries.

The summary of an hour holds its most frequent hashtags with their exact counts,
and the greatest count among those it leaves out. A hashtag that an hour leaves out
occurred at most that often, so a span's estimates err by at most the sum of these
bounds, which is below one part in ``KEPT`` of all hashtags in the span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch import storage
from tidewatch.functions import text as tx
from tidewatch.operators import hourly
from tidewatch.session import work_dir
from tidewatch.sources.feed import post_values

#: Hashtags in the summary of an hour.
KEPT = 1000
SPANS = (1, 6, 24, 72)
#: A row without ``hashtag`` stands for the hour itself.
SUMMARY_SCHEMA = "start timestamp, hashtag string, occurrences long, left_out long"


def hour_summaries(posts: DataFrame, kept: int = KEPT) -> DataFrame:
    """Rows ``SUMMARY_SCHEMA`` of the hours in which ``posts`` (``publish_ts``, ``hashtags``) arrived."""
    hour = F.date_trunc("hour", "publish_ts").alias("start")
    counts = posts.select(hour, F.explode("hashtags").alias("hashtag")).groupBy("start", "hashtag").agg(F.count("*").alias("occurrences"))
    place = F.row_number().over(Window.partitionBy("start").orderBy(F.desc("occurrences"), "hashtag"))
    most = counts.withColumn("place", place).where(F.col("place") <= kept + 1)
    next_ = F.max(F.when(F.col("place") > kept, F.col("occurrences"))).over(Window.partitionBy("start"))
    tags = most.withColumn("left_out", F.coalesce(next_, F.lit(0))).where(F.col("place") <= kept).drop("place")
    hours = posts.select(hour).distinct().join(tags.groupBy("start").agg(F.any_value("left_out").alias("left_out")), "start", "left")
    return tags.unionByName(hours.select("start", F.lit(None).cast("string").alias("hashtag"), F.lit(0).cast("long").alias("occurrences"),
                                         F.coalesce("left_out", F.lit(0)).alias("left_out")))


def top_of_spans(summaries: DataFrame, spans: tuple[int, ...] = SPANS, top: int = 10) -> DataFrame:
    """The ``top`` hashtags of the last so many hours, up to the newest that is stored."""
    newest = summaries.agg(F.max("hour")).first()[0]
    age = F.lit(newest) - F.col("hour")
    rows = summaries.withColumn("span_hours", F.explode(F.filter(F.array(*map(F.lit, spans)), lambda s: s > age)))
    bounds = rows.where("hashtag is null").groupBy("span_hours").agg(F.sum("left_out").alias("bound"))
    sums = rows.where("hashtag is not null").groupBy("span_hours", "hashtag").agg(F.sum(F.col("occurrences") - F.col("left_out")).alias("n"))
    found = sums.join(F.broadcast(bounds), "span_hours").select("span_hours", "hashtag", (F.col("n") + F.col("bound")).alias("est"))
    rank = F.row_number().over(Window.partitionBy("span_hours").orderBy(F.desc("est"), "hashtag"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("span_hours", "rank", "hashtag", "est")


def hashtag_span_summary(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Store a summary of every hour of the feed, and answer from these what trended lately."""
    store = store or storage.join(work_dir(spark, "hashtag_summaries"), "hours")
    posts = post_values(spark, tables_dir, ("publish_ts",), hashtags=tx.text_hashtags)
    hourly.replace_hours(hour_summaries(posts), store, "start")
    return top_of_spans(hourly.read(spark, store, SUMMARY_SCHEMA))
