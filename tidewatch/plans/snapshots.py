"""Queries over the stored result snapshots (cluster and trending-hashtag).

The store keeps one nested row per write. The result page reads the newest
row (a top-1, planned as ``TakeOrderedAndProject`` with no full sort); the
history queries unnest every row. Retried writes repeat a body under a new
key a moment later; ``snapshot_slot_upsert`` collapses them to one row per
20-second slide slot, latest write winning, and is an associative merge so
new batches can be upserted into its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.operators import versioned
from tidewatch.operators.windows import floor_to
from tidewatch.session import work_dir
from tidewatch.sources.tables import read_table

WINDOW_SECONDS = 60
SLIDE_SECONDS = 20
NO_CLUSTERS = "No clusters in this window."
NO_TRENDING = "No trending hashtags at this time."


def _clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cluster_snapshots")


def _hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hashtag_snapshots")


def newest(df: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` rows with the greatest datetime, ties to the greater key."""
    return df.orderBy(F.desc("datetime"), F.desc("entity_key")).limit(n)


def report_text(datetime_col: str = "datetime", clusters_col: str = "clusters",
                window_seconds: int = WINDOW_SECONDS):
    ts = F.date_format(F.col(datetime_col), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    header = F.concat(F.lit("Window ending "), ts, F.lit(f" for the past {window_seconds} seconds"))
    lines = F.transform(F.col(clusters_col), lambda c: F.concat(
        c.getField("cluster_id").cast("long").cast("string"), F.lit(", "),
        F.coalesce(c.getField("tweet"), F.lit(""))))
    body = F.when(F.size(clusters_col) == 0, F.lit(NO_CLUSTERS)).otherwise(
        F.concat_ws("\n", F.lit("Clusters in this window:"), F.array_join(lines, "\n")))
    return F.concat_ws("\n", header, body)


def window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _clusters(spark, tables_dir)
    return s.select("entity_key", "datetime", report_text().alias("report"))


def unnest_clusters(df: DataFrame, outer: bool) -> DataFrame:
    gen = F.posexplode_outer if outer else F.posexplode
    e = df.select("entity_key", "datetime", gen("clusters").alias("pos", "c"))
    return e.select("entity_key", "datetime", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("c.cluster_id").cast("int").alias("cluster_id"),
                    F.col("c.tweet").alias("tweet"))


def latest_cluster_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unnest_clusters(newest(_clusters(spark, tables_dir)), outer=True)


def snapshot_history_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unnest_clusters(_clusters(spark, tables_dir), outer=False)


def recent_snapshots(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    def top(df, kind, list_col):
        # Ranks over the at most ``n`` rows left by the top-k.
        w = Window.orderBy(F.desc("datetime"), F.desc("entity_key"))
        items = F.when(F.col(list_col).isNull(), F.lit(None)).otherwise(F.size(list_col))
        return (newest(df, n).withColumn("rank", F.row_number().over(w).cast("int"))
                .select(F.lit(kind).alias("kind"), "rank", "entity_key", "datetime",
                        items.cast("int").alias("items")))
    return (top(_clusters(spark, tables_dir), "clusters", "clusters")
            .unionByName(top(_hashtags(spark, tables_dir), "hashtags", "hashtags")))


def latest_trending_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest hashtag snapshot as ranked lines, or one notice line."""
    top = newest(_hashtags(spark, tables_dir))
    lines = top.select(F.posexplode("hashtags").alias("pos", "h")).select(
        (F.col("pos") + 1).cast("int").alias("position"),
        F.concat(F.col("h.name"), F.lit(" ("), F.col("h.occurrences").cast("string"), F.lit(")"))
        .alias("line"))
    notice = spark.range(1).select(F.lit(None).cast("int").alias("position"),
                                   F.lit(NO_TRENDING).alias("line"))
    both = lines.unionByName(notice)
    # At most eleven rows: keep the notice only when there is no line.
    n_lines = F.count("position").over(Window.partitionBy(F.lit(1)))
    return (both.withColumn("_n", n_lines)
            .where(F.col("position").isNotNull() | (F.col("_n") == 0)).drop("_n"))


# --------------------------------------------------------------------------
# Retry collapse per slide slot
# --------------------------------------------------------------------------

SLOT_COLUMNS = ("slot_start", "entity_key", "datetime", "clusters", "copies")


def merge_slots(batch: DataFrame, current: DataFrame | None = None,
                slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Merge raw snapshot rows into the per-slot table (associative)."""
    rows = batch.select(floor_to("datetime", slide_seconds).alias("slot_start"), "entity_key",
                        "datetime", "clusters", F.lit(1).cast("long").alias("copies"))
    if current is not None:
        rows = rows.unionByName(current.select(*SLOT_COLUMNS))
    kept = F.max_by(F.struct("entity_key", "datetime", "clusters"), F.struct("datetime", "entity_key"))
    return (rows.groupBy("slot_start").agg(kept.alias("k"), F.sum("copies").alias("copies"))
            .select("slot_start", "k.entity_key", "k.datetime", "k.clusters", "copies"))


def snapshot_slot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = os.path.join(work_dir(spark, "snapshot_slots"), "slots")
    return versioned.upsert(spark, table, _clusters(spark, tables_dir), merge_slots)


def representative_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = merge_slots(_clusters(spark, tables_dir))
    reps = (kept.select("entity_key", "datetime", F.explode("clusters.tweet").alias("tweet"))
            .dropDuplicates(["entity_key", "tweet"]))
    return reps.groupBy("tweet").agg(F.count("*").alias("snapshots"),
                                     F.min("datetime").alias("first_seen"),
                                     F.max("datetime").alias("last_seen"))


def hashtag_trend_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = _hashtags(spark, tables_dir)
    e = h.select("entity_key", "datetime", F.posexplode("hashtags").alias("pos", "h"))
    per_row = (e.groupBy(F.col("h.name").alias("name"), "entity_key")
               .agg(F.min("pos").alias("pos"), F.max("h.occurrences").alias("occ"),
                    F.first("datetime").alias("datetime")))
    return per_row.groupBy("name").agg(
        F.count("*").alias("snapshots"),
        (F.min("pos") + 1).cast("int").alias("best_position"),
        F.max("occ").alias("max_occurrences"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"))
