"""The streaming jobs over the message feed.

Every job reads the feed as a stream with the declared schema, ingests it
exactly once (``streaming.ingest``) and keeps its outputs under one folder:

* ``archive``: every accepted message, partitioned by arrival hour;
* per-batch outputs under ``batch=<id>`` (increments, snapshot updates);
* the streaming checkpoint.

Restarting a job with the same folder resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewatch import storage
from tidewatch.functions import text as tx
from tidewatch.operators import fold as fd
from tidewatch.operators import hourly
from tidewatch.operators import kmeans as km
from tidewatch.operators import windows as win
from tidewatch.operators.features import NUM_FEATURES
from tidewatch.operators.materialize import materialize
from tidewatch.plans import replay
from tidewatch.plans.feed_stats import ALLOWED_DELAY_SECONDS
from tidewatch.plans.stream_text import clean_filter_posts
from tidewatch.plans.windowed import ranked_hashtags
from tidewatch.session import work_dir
from tidewatch.sources.lexicon import Lexicons
from tidewatch.sources.tables import table_path
from tidewatch.streaming import ingest

WINDOW_SECONDS = 60
SLIDE_SECONDS = 20
COUNT_WINDOW_SECONDS = 60


def _paths(out: str) -> dict[str, str]:
    return {k: storage.join(out, k) for k in ("archive", "checkpoint", "increments", "snapshots", "digest", "touched", "late")}


def _batch_ids(path: str) -> list[int]:
    return sorted(int(d.split("=", 1)[1]) for d in storage.children(path)
                  if d.startswith("batch=") and ingest.committed(storage.join(path, d)))


def _read_batches(spark: SparkSession, path: str, schema: str, after: int | None = None) -> DataFrame:
    """Committed per-batch outputs under ``path`` (``batch=<id>/attempt=<x>``).

    ``path`` is the base path, so ``batch`` and ``attempt`` (and any
    partition column written inside an attempt) are partition columns that
    filters can prune on. ``after`` skips batches up to that id.
    """
    full = schema + ", batch long, attempt string"
    ids = [b for b in _batch_ids(path) if after is None or b > after]
    done = [ingest.committed(storage.join(path, f"batch={b:012d}")) for b in ids]
    if not done:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(*done)


# --------------------------------------------------------------------------
# Archive
# --------------------------------------------------------------------------

def feed_archive_job(spark: SparkSession, source: str, out: str, *, run_minutes: float = 0,
                     available_now: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct message once to the archive partitioned by arrival hour."""
    p = _paths(out)
    step = ingest.archive_step(None, p["archive"])
    ingest.run_stream(ingest.feed_stream(spark, source, max_files_per_trigger), step, p["checkpoint"],
                      run_minutes=run_minutes, available_now=available_now)
    return ingest.read_archive(spark, p["archive"]) or spark.createDataFrame([], ingest.ARCHIVE_SCHEMA)


def stream_feed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "feed_archive")
    return feed_archive_job(spark, table_path(tables_dir, "feed_messages"), out, available_now=True)


# --------------------------------------------------------------------------
# Keyword counts per minute
# --------------------------------------------------------------------------

KEYWORD_INCREMENTS = "window_start timestamp, keyword string, posts long"


def keyword_counts_job(spark: SparkSession, source: str, lexicon_dir: str, out: str, *,
                       run_minutes: float = 0, available_now: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts per one-minute arrival window and whole-token keyword."""
    p = _paths(out)
    keywords = Lexicons(spark, lexicon_dir).stream_keywords

    def job(spark_: SparkSession, new: DataFrame, batch_id: int) -> None:
        inc = (new.select(win.floor_to("publish_ts", COUNT_WINDOW_SECONDS).alias("window_start"),
                          tx.explode_computed(tx.keyword_tokens("text", keywords)).alias("keyword"))
               .where(F.col("keyword").isNotNull())
               .groupBy("window_start", "keyword").agg(F.count("*").alias("posts")))
        ingest.write_once(inc, storage.join(p["increments"], f"batch={batch_id:012d}"))

    ingest.run_stream(ingest.feed_stream(spark, source, max_files_per_trigger),
                      ingest.archive_step(job, p["archive"], ingest.ID_COLUMNS), p["checkpoint"],
                      run_minutes=run_minutes, available_now=available_now)
    return keyword_counts_result(spark, out)


def keyword_counts_result(spark: SparkSession, out: str) -> DataFrame:
    inc = _read_batches(spark, _paths(out)["increments"], KEYWORD_INCREMENTS)
    return (inc.groupBy("window_start", "keyword").agg(F.sum("posts").alias("posts"))
            .select("window_start",
                    (F.col("window_start") + F.make_interval(secs=F.lit(COUNT_WINDOW_SECONDS))).alias("window_end"),
                    "keyword", F.col("posts").cast("long")))


def stream_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "keyword_counts")
    return keyword_counts_job(spark, table_path(tables_dir, "feed_messages"), tables_dir, out,
                              available_now=True)


# --------------------------------------------------------------------------
# Volume by the time posts were written
# --------------------------------------------------------------------------

VOLUME_INCREMENTS = "pane timestamp, author string, posts long, matching long"


def event_volume_job(spark: SparkSession, source: str, lexicon_dir: str, out: str, *, run_minutes: float = 0,
                     available_now: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts, keyword posts and authors per 60 s window of writing time, sliding by 20 s.

    Posts that arrive over a minute after they were written, or don't tell when
    that was, count in no window and are found in ``late_posts`` instead. Whether
    a post is late depends on its own times, never on when this job saw it.
    """
    p = _paths(out)
    keywords = Lexicons(spark, lexicon_dir).stream_keywords
    delay = F.unix_micros("publish_ts") - F.unix_micros("event_ts")
    late = F.col("event_ts").isNull() | (delay > ALLOWED_DELAY_SECONDS * win.MICROS)

    def job(spark_: SparkSession, new: DataFrame, batch_id: int) -> None:
        ingest.write_once(new.where(late).select("message_id", "publish_ts", "event_ts", "author", "text"),
                          storage.join(p["late"], f"batch={batch_id:012d}"))
        # A row for each author and pane: authors are counted once per window when the windows are read.
        inc = new.where(~late).groupBy(win.floor_to("event_ts", SLIDE_SECONDS).alias("pane"), "author").agg(
            F.count("*").alias("posts"), F.count_if(tx.has_keyword_token("text", keywords)).alias("matching"))
        ingest.write_once(inc, storage.join(p["increments"], f"batch={batch_id:012d}"))

    ingest.run_stream(ingest.feed_stream(spark, source, max_files_per_trigger),
                      ingest.archive_step(job, p["archive"], ingest.ID_COLUMNS), p["checkpoint"],
                      run_minutes=run_minutes, available_now=available_now)
    inc = _read_batches(spark, p["increments"], VOLUME_INCREMENTS).select("pane", "author", "posts", "matching")
    by_author = win.expand_panes(inc, "pane", WINDOW_SECONDS, SLIDE_SECONDS).groupBy("window_start", "window_end", "author").agg(
        F.sum("posts").alias("posts"), F.sum("matching").alias("matching"))
    return by_author.groupBy("window_start", "window_end").agg(
        F.sum("posts").alias("posts"), F.sum("matching").alias("matching"), F.count("author").alias("authors"))


def late_posts(spark: SparkSession, out: str) -> DataFrame:
    """The posts that ``event_volume_job`` set aside, each once."""
    return _read_batches(spark, _paths(out)["late"], "message_id long, publish_ts timestamp, event_ts timestamp, author string, text string").drop(
        "batch", "attempt")


def stream_event_time_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_volume_job(spark, table_path(tables_dir, "feed_messages"), tables_dir, work_dir(spark, "event_volume"), available_now=True)


# --------------------------------------------------------------------------
# Trending hashtags per sliding window
# --------------------------------------------------------------------------

HASHTAG_INCREMENTS = "pane timestamp, hashtag string, n long, pane_hour timestamp"
SNAPSHOT_UPDATES = ("window_start timestamp, window_end timestamp, rank int, "
                    "hashtag string, occurrences long")


def trending_job(spark: SparkSession, source: str, out: str, *, run_minutes: float = 0,
                 available_now: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Top ten hashtags per 60 s window sliding by 20 s, as snapshots per window.

    Each batch adds per-pane counts of its new messages, then rewrites the
    snapshots of the windows its panes touch (from all counts of those
    panes) as a snapshot update tagged with the batch id; the current
    snapshot of a window is its update with the highest batch id.
    """
    p = _paths(out)

    def job(spark_: SparkSession, new: DataFrame, batch_id: int) -> None:
        inc = (new.select(win.floor_to("publish_ts", SLIDE_SECONDS).alias("pane"),
                          tx.explode_computed(tx.text_hashtags("text")).alias("hashtag"))
               .where(F.col("hashtag").isNotNull())
               .groupBy("pane", "hashtag").agg(F.count("*").alias("n"))
               .withColumn("pane_hour", F.date_trunc("hour", "pane"))
               # Partial counts are small: one file per hour instead of one per task and hour.
               .repartition("pane_hour"))
        inc_path = ingest.write_once(inc, storage.join(p["increments"], f"batch={batch_id:012d}"),
                                     partition_by=("pane_hour",))
        snap_path = storage.join(p["snapshots"], f"batch={batch_id:012d}")
        if ingest.committed(snap_path):
            return
        # A batch of only redelivered messages writes no increment file.
        touched = [r["pane"] for r in spark_.read.schema(HASHTAG_INCREMENTS).parquet(inc_path)
                   .select("pane").distinct().collect()]
        if not touched:
            return
        k = win.panes_per_window(WINDOW_SECONDS, SLIDE_SECONDS)
        lo, hi = min(touched), max(touched)
        span = dt.timedelta(seconds=(k - 1) * SLIDE_SECONDS)
        all_inc = _read_batches(spark_, p["increments"], HASHTAG_INCREMENTS)
        # Pane-hour bounds prune every earlier batch's increments to the
        # hours this batch touched.
        near = all_inc.where((F.col("pane_hour") >= F.date_trunc("hour", F.lit(lo - span)))
                             & (F.col("pane_hour") <= F.date_trunc("hour", F.lit(hi + span)))
                             & (F.col("pane") >= F.lit(lo - span)) & (F.col("pane") <= F.lit(hi + span)))
        per_pane = near.groupBy("pane", "hashtag").agg(F.sum("n").alias("n"))
        counts = (win.expand_panes(per_pane, "pane", WINDOW_SECONDS, SLIDE_SECONDS)
                  .groupBy("window_start", "window_end", "hashtag").agg(F.sum("n").alias("occurrences")))
        touched_windows = spark_.createDataFrame([(t,) for t in touched], "pane timestamp").select(
            F.explode(win.window_starts_of_pane("pane", WINDOW_SECONDS, SLIDE_SECONDS)).alias("window_start")
        ).distinct()
        ranked = ranked_hashtags(counts.join(F.broadcast(touched_windows), "window_start", "left_semi"))
        ingest.write_once(ranked.select("window_start", "window_end", "rank", "hashtag", "occurrences"),
                          snap_path)

    ingest.run_stream(ingest.feed_stream(spark, source, max_files_per_trigger),
                      ingest.archive_step(job, p["archive"], ingest.ID_COLUMNS), p["checkpoint"],
                      run_minutes=run_minutes, available_now=available_now)
    return trending_result(spark, out)


def _latest_compaction(root: str) -> tuple[int | None, str | None]:
    for upto in sorted((int(d.split("=", 1)[1]) for d in storage.children(root) if d.startswith("upto=")),
                       reverse=True):
        done = ingest.committed(storage.join(root, f"upto={upto:012d}"))
        if done:
            return upto, done
    return None, None


def _resolved_updates(spark: SparkSession, out: str) -> DataFrame:
    """The current snapshot rows with the batch that wrote them: the newest
    compaction plus the updates of later batches, latest batch per window."""
    upto, compacted = _latest_compaction(storage.join(out, "snapshots_compacted"))
    updates = _read_batches(spark, _paths(out)["snapshots"], SNAPSHOT_UPDATES, after=upto)
    updates = updates.select("window_start", "window_end", "rank", "hashtag", "occurrences", "batch")
    if compacted:
        updates = updates.unionByName(spark.read.schema(SNAPSHOT_UPDATES + ", batch long").parquet(compacted))
    latest = updates.groupBy("window_end").agg(F.max("batch").alias("batch"))
    return updates.join(latest, ["window_end", "batch"])


def trending_result(spark: SparkSession, out: str) -> DataFrame:
    return _resolved_updates(spark, out).select("window_start", "window_end", "rank", "hashtag",
                                                "occurrences")


def compact_trending(spark: SparkSession, out: str) -> str | None:
    """Write the current snapshots of the trending job as one compaction.

    Readers then skip every batch folder up to the compacted batch id, so
    reading stays proportional to the snapshots, not to the batches run.
    Earlier folders are kept; removing them is an operational choice.
    """
    ids = _batch_ids(_paths(out)["snapshots"])
    if not ids:
        return None
    upto = ids[-1]
    rows = _resolved_updates(spark, out).where(F.col("batch") <= upto)
    return ingest.write_once(rows.select("window_start", "window_end", "rank", "hashtag",
                                         "occurrences", "batch"),
                             storage.join(out, "snapshots_compacted", f"upto={upto:012d}"))


def stream_trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "trending")
    return trending_job(spark, table_path(tables_dir, "feed_messages"), out, available_now=True)


# --------------------------------------------------------------------------
# Topic digest
# --------------------------------------------------------------------------

#: Per batch: the earliest of its new posts, the earliest and latest of all posts so far, and up to when windows were closed.
TOUCHED = "earliest long, first long, newest long, closed long"


def _at(micros: int):
    return F.timestamp_micros(F.lit(micros))


def close_windows(spark: SparkSession, archive_dir: str, digest_dir: str, model: km.KMeansModel, lex: Lexicons,
                  until: int, since: int | None, decimals: int | None, max_rows_per_task: int) -> None:
    """Fold the model over the windows that end by ``until`` (microseconds).

    The fold continues after its last window, or before the first window that
    holds a post from ``since`` on."""
    past = fd.last_state(spark, digest_dir, since)
    after = past[0] if past else None
    if after is not None and after >= until:
        return
    # The hour bounds let the scan skip archive partitions of other windows.
    posts = ingest.read_archive(spark, archive_dir).where(
        (F.col("publish_hour") <= F.date_trunc("hour", _at(until))) & (F.col("publish_ts") < _at(until)))
    if after is not None:
        first = _at(after - (WINDOW_SECONDS - SLIDE_SECONDS) * win.MICROS)
        posts = posts.where((F.col("publish_hour") >= F.date_trunc("hour", first)) & (F.col("publish_ts") >= first))
    counted = replay.with_term_frequencies(clean_filter_posts(posts.select("message_id", "publish_ts", "text"), lex))
    counted = materialize(counted.select("message_id", "publish_ts", "tf_entries"), "digest_counts")
    fd.fold(spark, replay.first_windows(counted), model, digest_dir, decay=replay.DECAY, decimals=decimals, since=since,
            max_rows_per_task=max_rows_per_task, overlap=replay.OVERLAP, until=until)


def digest_result(spark: SparkSession, out: str, after: int | None = None) -> DataFrame:
    """Representatives of every closed window (ending after ``after``), at most
    five per window (lowest ids)."""
    p = _paths(out)
    archive = ingest.read_archive(spark, p["archive"])
    if archive is None:
        archive = spark.createDataFrame([], ingest.ARCHIVE_SCHEMA)
    elif after is not None:
        archive = archive.where(F.col("publish_hour") >= F.date_trunc("hour", _at(after - WINDOW_SECONDS * win.MICROS)))
    return replay.representatives_with_text(fd.results(spark, p["digest"], after), archive)


def store_snapshots(spark: SparkSession, out: str, first: int, after: int | None, until: int) -> None:
    """Store the snapshots of the windows that end after ``after`` and by ``until``; ``first`` is the earliest post.

    Their hours are written as a whole, so a repeated batch leaves the same rows."""
    start = replay.first_window_end(first)
    if after is not None:
        start = max(start, replay.first_window_end(after) // fd.HOUR_MICROS * fd.HOUR_MICROS)
    if start <= until:
        filled = replay.snapshots_from_representatives(digest_result(spark, out, start - 1)).select("datetime", "clusters")
        hourly.replace_hours(replay.with_empty_windows(filled, start, until), _paths(out)["snapshots"], "datetime")


def digest_snapshots(spark: SparkSession, out: str, after: int | None = None) -> DataFrame:
    """The stored snapshots (of windows ending after ``after``): one for each window from the earliest that holds
    any post to the last closed one, with its end and its clusters, none if no post has a keyword."""
    stored = hourly.read(spark, _paths(out)["snapshots"], replay.SNAPSHOT_SCHEMA)
    if after is not None:
        stored = stored.where((F.col("hour") >= after // fd.HOUR_MICROS) & (F.col("datetime") > _at(after)))
    return stored.drop("hour")


# The digest re-reads posts of open windows: ids, arrival time and text.
DIGEST_ARCHIVE_COLUMNS = ("message_id", "publish_ts", "text", "publish_hour")


def topic_digest_job(spark: SparkSession, source: str, lexicon_dir: str, out: str, *, start_model: km.KMeansModel,
                     allowed_delay_seconds: int = 0, run_minutes: float = 0, available_now: bool = False,
                     processing_time: str = f"{SLIDE_SECONDS} seconds", max_files_per_trigger: int | None = None,
                     decimals: int | None = None, on_snapshots: Callable[[DataFrame], None] | None = None,
                     max_rows_per_task: int = fd.DEFAULT_MAX_ROWS_PER_TASK) -> DataFrame:
    """Cluster the last 60 s of keyword posts every 20 s with the online model.

    After each micro-batch, windows ending by the greatest arrival time seen
    are folded in order. Posts that arrive for windows already closed reopen
    them: the fold continues from the last state before them, and the new
    windows replace the old ones. ``allowed_delay_seconds`` closes windows that
    much later, which saves such repeats but never changes the final result.
    Each window's snapshot is stored, keyed by its end, and ``on_snapshots`` gets
    those of the windows closed after each micro-batch. When a bounded run ends,
    no window stays open.
    """
    p = _paths(out)
    lex = Lexicons(spark, lexicon_dir)

    def noted(batch_id: int) -> Row | None:
        done = ingest.committed(storage.join(p["touched"], f"batch={batch_id:012d}"))
        return spark.read.schema(TOUCHED).parquet(done).first() if done else None

    def close(seen: Row, closed: int | None, delay_seconds: int, since: int | None) -> None:
        # Windows closed before stay closed, whatever delay the job now allows.
        until = max([seen.newest - delay_seconds * win.MICROS, *([] if closed is None else [closed])])
        close_windows(spark, p["archive"], p["digest"], start_model, lex, until, since, decimals, max_rows_per_task)
        after = None if closed is None else closed if since is None else min(closed, since)
        store_snapshots(spark, out, seen.first, after, until)
        if on_snapshots is not None:
            on_snapshots(digest_snapshots(spark, out, after))

    def note_times(spark_: SparkSession, new: DataFrame, batch_id: int) -> None:
        # Written before the posts are archived, so a retry still knows which windows they touch.
        at, before = F.unix_micros("publish_ts"), noted(batch_id - 1)
        known = {c: F.lit(before and before[c]).cast("long") for c in ("first", "newest")}
        ingest.write_once(new.agg(F.min(at).alias("earliest"), F.least(F.min(at), known["first"]).alias("first"),
                                  F.greatest(F.max(at), known["newest"]).alias("newest"),
                                  F.lit(hourly.latest(spark, p["snapshots"], "datetime")).cast("long").alias("closed")),
                          storage.join(p["touched"], f"batch={batch_id:012d}"))

    def step(batch: DataFrame, batch_id: int) -> None:
        ingest.archive_step(note_times, p["archive"], DIGEST_ARCHIVE_COLUMNS)(batch, batch_id)
        seen = noted(batch_id)
        if seen.earliest is not None:
            close(seen, seen.closed, allowed_delay_seconds, seen.earliest)

    ingest.run_stream(ingest.feed_stream(spark, source, max_files_per_trigger), step, p["checkpoint"],
                      run_minutes=run_minutes, available_now=available_now, processing_time=processing_time)
    batches = _batch_ids(p["touched"]) if allowed_delay_seconds else []
    if batches and (seen := noted(batches[-1])).newest is not None:
        close(seen, hourly.latest(spark, p["snapshots"], "datetime"), 0, None)
    return digest_result(spark, out)


def stream_topic_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digest over the whole feed, from a saved start model."""
    return topic_digest_job(spark, table_path(tables_dir, "feed_messages"), tables_dir, work_dir(spark, "topic_digest"),
                            start_model=km.load_saved_model(spark, tables_dir, replay.REPLAY_MODEL), available_now=True)


def stream_digest_cold_start(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    """The digest where no saved model exists: from seeded random centres,
    which are saved first. One snapshot per window, also of windows without
    keyword posts."""
    out = work_dir(spark, "digest_cold_start")
    model_path = storage.join(out, "start_model")
    km.random_centers(spark, k, NUM_FEATURES, seed=seed).to_df(spark).write.parquet(model_path)
    topic_digest_job(spark, table_path(tables_dir, "feed_messages"), tables_dir, out,
                     start_model=km.collect_model(spark.read.schema(km.MODEL_SCHEMA).parquet(model_path)),
                     available_now=True, decimals=replay.COMPARED_DECIMALS)
    return digest_snapshots(spark, out)
