WITH latest AS (
  SELECT status_id, account, retweeted_status AS rs FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) AS rn FROM timeline_statuses
  ) WHERE rn = 1
)
SELECT rs.status_id AS original_id, arg_min(rs.author, status_id) AS author,
       count(*) AS reposts, count(DISTINCT account) AS accounts,
       rs.status_id IN (SELECT status_id FROM timeline_statuses) AS in_table
FROM latest WHERE rs.status_id IS NOT NULL
GROUP BY rs.status_id
