SELECT status_id, fetched_at,
       coalesce(list_transform(any_value(entities).user_mentions, lambda m: m.screen_name), []::VARCHAR[]) AS user_mentions
FROM timeline_statuses
GROUP BY status_id, fetched_at
