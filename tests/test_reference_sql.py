"""Queries against their reference SQL, run in DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tidewatch.plans import feed_stats, snapshots, timeline
from tidewatch.plans import corpus, digest
from tidewatch.plans.sql import load, names
from tidewatch.sources import lexicon

QUERIES = {
    "resolve_repost": timeline.resolve_repost,
    "extract_hashtags": timeline.extract_hashtags,
    "extract_mentions": timeline.extract_mentions,
    "timeline_merge_latest": timeline.timeline_merge_latest,
    "account_timeline": timeline.account_timeline,
    "mention_graph_edges": timeline.mention_graph_edges,
    "repost_original_counts": timeline.repost_original_counts,
    "lexicon_terms": lexicon.lexicon_terms,
    "late_message_report": feed_stats.late_message_report,
    "preview_rows": corpus.preview_rows,
    "snapshot_history_flatten": snapshots.snapshot_history_flatten,
    "latest_cluster_snapshot": snapshots.latest_cluster_snapshot,
    "recent_snapshots": snapshots.recent_snapshots,
    "latest_trending_page": snapshots.latest_trending_page,
    "hashtag_trend_history": snapshots.hashtag_trend_history,
    "snapshot_slot_upsert": snapshots.snapshot_slot_upsert,
    "representative_recurrence": snapshots.representative_recurrence,
    "window_report": snapshots.window_report,
    "corpus_csv_roundtrip": corpus.corpus_csv_roundtrip,
    "timeline_flatten": timeline.timeline_flatten,
    "top_hashtags_per_account": timeline.top_hashtags_per_account,
    "kmeans_split_dying": digest.kmeans_split_dying,
    "lexicon_validation": lexicon.lexicon_validation,
    "hashtag_cooccurrence": timeline.hashtag_cooccurrence,
    "account_activity_summary": timeline.account_activity_summary,
}

TABLES = ["feed_messages", "timeline_statuses", "corpus_export", "lexicon_lines", "model_centers",
          "cluster_snapshots", "hashtag_snapshots"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def test_every_reference_sql_has_a_query():
    assert set(names()) <= set(QUERIES)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    if name not in names():
        pytest.skip("no reference SQL")
    got_df = QUERIES[name](spark, folder)
    cols = got_df.columns
    got = sorted((tuple(norm(r[c]) for c in cols) for r in got_df.collect()), key=repr)
    con = duck(folder)
    res = con.execute(load(name))
    want_cols = [d[0] for d in res.description]
    assert want_cols == cols
    want = sorted((tuple(norm(x) for x in row) for row in res.fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want
