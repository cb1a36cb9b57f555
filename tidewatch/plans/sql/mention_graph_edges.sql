WITH latest AS (
  SELECT status_id, arg_max(account, fetched_at) AS account, arg_max(created_at, fetched_at) AS created_at,
         arg_max(entities, fetched_at) AS entities
  FROM timeline_statuses GROUP BY status_id
), edges AS (
  SELECT DISTINCT status_id, account AS source, created_at, lower(unnest(entities.user_mentions).screen_name) AS target
  FROM latest
)
SELECT source, target, count(*) AS statuses, min(created_at) AS first_at
FROM edges WHERE target IS NOT NULL AND target <> lower(source)
GROUP BY source, target
