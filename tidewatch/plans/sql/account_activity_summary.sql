WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) AS rn FROM timeline_statuses
  ) WHERE rn = 1
), base AS (
  SELECT account, count(*) AS statuses, count(*) FILTER (WHERE retweeted_status IS NOT NULL) AS reposts,
         min(created_at) AS first_created, max(created_at) AS last_created
  FROM latest GROUP BY account
), tags AS (
  SELECT account, count(DISTINCT t) AS distinct_hashtags FROM (
    SELECT account, lower(unnest(entities.hashtags).text) AS t FROM latest) WHERE t IS NOT NULL GROUP BY account
), ments AS (
  SELECT account, count(DISTINCT t) AS distinct_mentions FROM (
    SELECT account, lower(unnest(entities.user_mentions).screen_name) AS t FROM latest) WHERE t IS NOT NULL GROUP BY account
)
SELECT b.account, b.statuses, b.reposts, coalesce(t.distinct_hashtags, 0) AS distinct_hashtags,
       coalesce(m.distinct_mentions, 0) AS distinct_mentions, b.first_created, b.last_created
FROM base b LEFT JOIN tags t USING (account) LEFT JOIN ments m USING (account)
