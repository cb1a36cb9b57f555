"""Streaming jobs over a feed split into several files: equal to batch, and a
restart neither loses nor repeats anything."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tidewatch.plans import windowed
from tidewatch.sources.tables import table_path
from tidewatch.streaming import jobs


@pytest.fixture(scope="module")
def split_feed(sf001, tmp_path_factory):
    """The smallest feed cut into four files in arrival order, plus the copies
    the table already holds."""
    folder = tmp_path_factory.mktemp("feed")
    table = pq.read_table(table_path(sf001, "feed_messages")).sort_by("publish_ts")
    n = table.num_rows
    parts = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    return str(folder), parts


def write_parts(folder, parts, first=0):
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(parts, start=first):
        pq.write_table(p, os.path.join(folder, f"part-{i:03d}.parquet"))


def test_archive_once_per_message_across_restart(spark, split_feed, scratch, sf001):
    folder, parts = split_feed
    src = os.path.join(scratch, "src")
    write_parts(src, parts[:2])
    out = os.path.join(scratch, "out")
    jobs.feed_archive_job(spark, src, out, available_now=True, max_files_per_trigger=1)
    # Redeliver a whole earlier file under a new name, then add the rest.
    write_parts(src, parts[2:], first=2)
    pq.write_table(parts[0], os.path.join(src, "redelivered.parquet"))
    archive = jobs.feed_archive_job(spark, src, out, available_now=True, max_files_per_trigger=1)
    raw = spark.read.parquet(table_path(sf001, "feed_messages"))
    assert archive.count() == archive.select("message_id").distinct().count()
    assert archive.count() == raw.select("message_id").distinct().count()


def test_keyword_counts_equal_batch(spark, split_feed, scratch, sf001):
    folder, parts = split_feed
    src = os.path.join(scratch, "src")
    write_parts(src, parts)
    got = jobs.keyword_counts_job(spark, src, sf001, os.path.join(scratch, "out"),
                                  available_now=True, max_files_per_trigger=1)
    from tidewatch.functions import text as tx
    from tidewatch.sources.feed import feed_posts
    from tidewatch.sources.lexicon import Lexicons
    kws = Lexicons(spark, sf001).stream_keywords
    posts = feed_posts(spark, sf001, ("message_id", "publish_ts", "data"))
    want = (posts.select(F.window("publish_ts", "60 seconds").start.alias("window_start"),
                         F.explode(tx.keyword_tokens("text", kws)).alias("keyword"))
            .groupBy("window_start", "keyword").agg(F.count("*").alias("posts")))
    g = got.select("window_start", "keyword", "posts")
    assert g.count() == want.count() > 0
    assert g.exceptAll(want).count() == 0


def test_trending_equals_batch(spark, split_feed, scratch, sf001):
    folder, parts = split_feed
    src = os.path.join(scratch, "src")
    write_parts(src, parts)
    got = jobs.trending_job(spark, src, os.path.join(scratch, "out"), available_now=True,
                            max_files_per_trigger=1)
    nested = windowed.trending_hashtags(spark, sf001)
    want = nested.select(F.col("datetime").alias("window_end"),
                         F.posexplode("hashtags").alias("pos", "h")).select(
        "window_end", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("h.name").alias("hashtag"), F.col("h.occurrences").alias("occurrences"))
    g = got.select("window_end", "rank", "hashtag", "occurrences")
    assert g.count() == want.count() > 0
    assert g.exceptAll(want).count() == 0


def test_bounded_run_stops_after_its_minutes(spark, split_feed, scratch):
    import time

    folder, parts = split_feed
    src = os.path.join(scratch, "src")
    write_parts(src, parts)
    t0 = time.time()
    archive = jobs.feed_archive_job(spark, src, os.path.join(scratch, "out"), run_minutes=0.25)
    assert time.time() - t0 < 120
    assert archive.count() > 0


def test_trending_compaction_keeps_results(spark, split_feed, scratch, sf001):
    folder, parts = split_feed
    src = os.path.join(scratch, "src")
    out = os.path.join(scratch, "out")
    write_parts(src, parts[:2])
    before = jobs.trending_job(spark, src, out, available_now=True, max_files_per_trigger=1)
    cols = ["window_end", "rank", "hashtag", "occurrences"]
    before_rows = before.select(*cols).collect()
    assert jobs.compact_trending(spark, out) is not None
    after = jobs.trending_result(spark, out).select(*cols)
    assert sorted(after.collect()) == sorted(before_rows)
    write_parts(src, parts[2:], first=2)
    pq.write_table(parts[1], os.path.join(src, "redelivered.parquet"))
    got = jobs.trending_job(spark, src, out, available_now=True, max_files_per_trigger=1).select(*cols)
    nested = windowed.trending_hashtags(spark, sf001)
    want = nested.select(F.col("datetime").alias("window_end"),
                         F.posexplode("hashtags").alias("pos", "h")).select(
        "window_end", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("h.name").alias("hashtag"), F.col("h.occurrences").alias("occurrences"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_volume_by_writing_time_sets_late_posts_aside(spark, split_feed, scratch, sf001):
    folder, parts = split_feed
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    write_parts(src, [parts[2], parts[0]])
    jobs.event_volume_job(spark, src, sf001, out, available_now=True, max_files_per_trigger=1)
    write_parts(src, [parts[3], parts[1], parts[2]], first=2)
    got = jobs.event_volume_job(spark, src, sf001, out, available_now=True, max_files_per_trigger=1).collect()
    rows = {r["message_id"]: r for p in parts for r in p.to_pylist()}.values()
    keywords = {r.line.strip() for r in spark.read.parquet(table_path(sf001, "lexicon_lines")).where("lexicon = 'keywords'").collect()} - {""}
    late = {r["message_id"] for r in rows if r["event_ts"] is None or (r["publish_ts"] - r["event_ts"]).total_seconds() > 60}
    want = {}
    for r in rows:
        if r["message_id"] not in late:
            text = (r["data"] or b"").decode(errors="replace")
            for k in range(3):
                found = want.setdefault((int(r["event_ts"].timestamp()) // 20 + k + 1) * 20, [0, 0, set()])
                found[0] += 1
                found[1] += bool(keywords & set(re.split(r"[ \t\n\x0b\x0c\r]", text)))
                found[2] |= {r["author"]} - {None}
    assert {int(r.window_end.timestamp()): (r.posts, r.matching, r.authors) for r in got} == {e: (n, m, len(a)) for e, (n, m, a) in want.items()}
    aside = [r.message_id for r in jobs.late_posts(spark, out).collect()]
    assert set(aside) == late != set() and len(aside) == len(late)
