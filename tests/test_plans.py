"""Physical-plan properties the jobs rely on at scale."""
from tidewatch.plans import digest, stream_text, timeline, windowed


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stream_filter_has_one_shuffle_and_a_pruned_scan(spark, sf001):
    p = plan(stream_text.stream_clean_filter(spark, sf001))
    assert p.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<message_id:bigint,publish_ts:timestamp,data:binary>" in p


def test_per_account_top_k_limits_before_the_shuffle(spark, sf001):
    p = plan(timeline.account_timeline(spark, sf001))
    assert "ReadSchema: struct<status_id:bigint,account:string,fetched_at:timestamp,created_at:timestamp>" in p
    assert "WindowGroupLimit" in p and "Partial" in p
    assert "BroadcastHashJoin" in p


def test_trending_ranks_with_group_limits(spark, sf001):
    p = plan(windowed.trending_hashtags(spark, sf001))
    # Copies of a message are merged by a shuffle that carries hashtags, not texts.
    assert "first(hashtags" in p and "first(data" not in p
    assert "WindowGroupLimit" in p and "Partial" in p


def test_idf_reaches_rows_without_a_join(spark, sf001):
    p = plan(digest.filtered_features(spark, sf001))
    assert "Subquery" in p
    assert "SortMergeJoin" not in p and "BroadcastNestedLoopJoin" not in p


def test_posts_are_searched_for_keywords_once(spark, sf001):
    assert plan(digest.filtered_posts(spark, sf001)).count("RLIKE") == plan(stream_text.stream_clean_filter(spark, sf001)).count("RLIKE")
