WITH watched AS (
  SELECT DISTINCT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS account
  FROM lexicon_lines WHERE lexicon = 'accounts'
), latest AS (
  SELECT status_id, arg_max(account, fetched_at) AS account, arg_max(created_at, fetched_at) AS created_at
  FROM timeline_statuses GROUP BY status_id
), ranked AS (
  SELECT l.account, l.status_id, l.created_at,
         row_number() OVER (PARTITION BY l.account ORDER BY l.created_at DESC, l.status_id DESC) AS rank
  FROM latest l WHERE l.account IN (SELECT account FROM watched WHERE account <> '')
)
SELECT account, status_id, created_at, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 1000
