"""Exactly-once ingest of the message feed for the streaming jobs.

The broker redelivers messages, and a micro-batch can be retried after a
failure, so every job keeps an *archive* of the messages it has accepted,
partitioned by arrival hour. Each micro-batch:

1. decodes the payloads and drops copies within the batch;
2. drops messages already in the archive (an anti-join that reads only the
   archive partitions of the hours present in the batch: copies of a message
   share its ``publish_ts``);
3. lets the job write its per-batch outputs, each under the batch id and
   skipped when that batch id was already committed;
4. appends the new messages to the archive.

A retry after step 3 finds its outputs committed; a retry after step 4 finds
no new message. Either way nothing is lost or counted twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch import storage
from tidewatch.functions import text as tx
from tidewatch.sources.tables import FEED_MESSAGES

ARCHIVE_COLUMNS = ("message_id", "publish_ts", "event_ts", "author", "lang", "text",
                   "valid_utf8", "publish_hour")
ARCHIVE_SCHEMA = (
    "message_id long, publish_ts timestamp, event_ts timestamp, author string, lang string, "
    "text string, valid_utf8 boolean, publish_hour timestamp")


def as_stream_path(source: str) -> str:
    """The file source takes a folder or a glob; a single file becomes a glob
    matching just that file."""
    if not any(c in source for c in "*?[{") and storage.is_file(source):
        return f"{source[:-1]}[{source[-1]}]"
    return source


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files (a folder, a glob or one file),
    with the declared schema."""
    reader = spark.readStream.schema(FEED_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(as_stream_path(source))


def decode_batch(batch: DataFrame) -> DataFrame:
    """Decoded rows in the archive's shape, one per message id."""
    return (batch.dropDuplicates(["message_id"])
            .select("message_id", "publish_ts", "event_ts", "author", "lang",
                    tx.decode_utf8("data").alias("text"),
                    tx.is_valid_utf8("data").alias("valid_utf8"),
                    F.date_trunc("hour", "publish_ts").alias("publish_hour")))


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame | None:
    if not any(d.startswith("publish_hour=") for d in storage.children(archive_dir)):
        return None
    return spark.read.schema(ARCHIVE_SCHEMA).option("basePath", archive_dir).parquet(archive_dir)


def unseen(spark: SparkSession, decoded: DataFrame, archive_dir: str) -> DataFrame:
    """Rows of ``decoded`` whose message id the archive does not hold yet."""
    archive = read_archive(spark, archive_dir)
    if archive is None:
        return decoded
    hours = [r["publish_hour"] for r in decoded.select("publish_hour").distinct().collect()]
    if not hours:
        return decoded
    seen = archive.where(F.col("publish_hour").isin(hours)).select("publish_hour", "message_id")
    return decoded.join(seen, ["publish_hour", "message_id"], "left_anti")


ID_COLUMNS = ("message_id", "publish_ts", "publish_hour")


def append_archive(new: DataFrame, archive_dir: str, columns: tuple[str, ...] = ARCHIVE_COLUMNS) -> None:
    """Append accepted messages; jobs that only need to recognise seen ids
    keep ``ID_COLUMNS`` (columns left out read back as null)."""
    new.select(*columns).write.mode("append").partitionBy("publish_hour").parquet(archive_dir)


def committed(path: str) -> str | None:
    """The committed attempt folder of a per-batch output, if any."""
    for d in storage.children(path):
        if d.startswith("attempt=") and storage.exists(storage.join(path, d, "_SUCCESS")):
            return storage.join(path, d)
    return None


def write_once(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write a per-batch output unless that batch's output is already committed.

    Each attempt writes its own folder, so a retry never touches files of an
    earlier attempt; readers use the committed one.
    """
    done = committed(path)
    if done:
        return done
    target = storage.join(path, f"attempt={uuid.uuid4().hex}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def archive_step(job: Callable[[SparkSession, DataFrame, int], None] | None, archive_dir: str,
                 columns: tuple[str, ...] = ARCHIVE_COLUMNS):
    """A ``foreachBatch`` function: dedup against the archive, run ``job`` on
    the new messages, then archive them (``columns`` of them)."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = unseen(spark, decode_batch(batch), archive_dir).persist()
        try:
            if job is not None:
                job(spark, new, batch_id)
            append_archive(new, archive_dir, columns)
        finally:
            new.unpersist()

    return step


def run_stream(stream: DataFrame, step, checkpoint_dir: str, *, run_minutes: float = 0,
               available_now: bool = False, processing_time: str | None = None,
               name: str | None = None) -> StreamingQuery:
    """Start ``foreachBatch(step)`` with a checkpoint and wait.

    ``available_now`` processes what the source holds and stops. Otherwise
    the query runs for ``run_minutes`` minutes, or until stopped when 0.
    """
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    elif run_minutes and run_minutes > 0:
        if not query.awaitTermination(run_minutes * 60):
            query.stop()
    else:
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
