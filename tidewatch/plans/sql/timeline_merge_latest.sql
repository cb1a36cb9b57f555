WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) AS rn,
         count(*) OVER (PARTITION BY status_id) AS fetches,
         min(fetched_at) OVER (PARTITION BY status_id) AS first_fetched_at
  FROM timeline_statuses
)
SELECT status_id, account, created_at, fetched_at, first_fetched_at, fetches,
       retweeted_status IS NOT NULL AS is_repost, full_text
FROM ranked WHERE rn = 1
