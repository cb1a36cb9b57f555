WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) AS rn FROM timeline_statuses
  ) WHERE rn = 1
), tags AS (
  SELECT DISTINCT status_id, lower(unnest(entities.hashtags).text) AS tag FROM latest
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS statuses
FROM tags a JOIN tags b ON a.status_id = b.status_id AND a.tag < b.tag
GROUP BY a.tag, b.tag HAVING count(*) >= 2
