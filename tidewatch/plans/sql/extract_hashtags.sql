SELECT status_id, fetched_at,
       coalesce(list_transform(any_value(entities).hashtags, lambda h: h.text), []::VARCHAR[]) AS hash_tags
FROM timeline_statuses
GROUP BY status_id, fetched_at
