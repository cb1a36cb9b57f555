WITH watched AS (
  SELECT DISTINCT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS account
  FROM lexicon_lines WHERE lexicon = 'accounts'
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) AS rn FROM timeline_statuses
  ) WHERE rn = 1 AND account IN (SELECT account FROM watched WHERE account <> '')
), tags AS (
  SELECT account, lower(unnest(entities.hashtags).text) AS hashtag FROM latest
), counted AS (
  SELECT account, hashtag, count(*) AS occurrences FROM tags WHERE hashtag IS NOT NULL GROUP BY account, hashtag
)
SELECT account, CAST(rank AS INTEGER) AS rank, hashtag, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY occurrences DESC, hashtag) AS rank FROM counted
) WHERE rank <= 3
