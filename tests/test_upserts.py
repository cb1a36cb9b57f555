"""Upsert laws: merging batch by batch equals merging their union."""

import os

from pyspark.sql import functions as F
from tidewatch.operators import versioned
from tidewatch.plans import snapshots, timeline


def _split(df, key):
    """Two halves by a hash of the key, so repeated keys land in both."""
    h = F.abs(F.xxhash64(F.col(key), F.monotonically_increasing_id())) % 2
    df = df.withColumn("_half", h).cache()
    return df.where("_half = 0").drop("_half"), df.where("_half = 1").drop("_half")


def _same(a, b, cols):
    a = a.select(*cols)
    b = b.select(*cols)
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_status_upsert_is_associative(spark, odd, scratch):
    raw = spark.read.parquet(os.path.join(odd, "timeline_statuses.parquet"))
    first, second = _split(raw, "status_id")
    table = os.path.join(scratch, "statuses")
    timeline.upsert_statuses(spark, table, first)
    stepped = timeline.upsert_statuses(spark, table, second)
    once = timeline.merge_latest(raw)
    assert versioned.complete_versions(table) == [0, 1]
    assert _same(stepped, once, list(timeline.MERGED_COLUMNS))


def test_snapshot_slots_upsert_is_associative(spark, odd, scratch):
    raw = spark.read.parquet(os.path.join(odd, "cluster_snapshots.parquet"))
    first, second = _split(raw, "entity_key")
    table = os.path.join(scratch, "slots")
    versioned.upsert(spark, table, first, snapshots.merge_slots)
    stepped = versioned.upsert(spark, table, second, snapshots.merge_slots)
    once = snapshots.merge_slots(raw)
    cols = ["slot_start", "entity_key", "datetime", "copies"]
    assert _same(stepped, once, cols)
    assert _same(stepped.select("slot_start", F.to_json("clusters").alias("c")),
                 once.select("slot_start", F.to_json("clusters").alias("c")), ["slot_start", "c"])


def test_upsert_of_an_empty_batch(spark, odd, scratch):
    raw = spark.read.parquet(os.path.join(odd, "timeline_statuses.parquet"))
    table = os.path.join(scratch, "statuses")
    empty = timeline.upsert_statuses(spark, table, raw.where("false"))
    assert empty.count() == 0
    full = timeline.upsert_statuses(spark, table, raw)
    assert _same(full, timeline.merge_latest(raw), list(timeline.MERGED_COLUMNS))
