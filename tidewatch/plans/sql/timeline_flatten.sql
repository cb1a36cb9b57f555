SELECT status_id, fetched_at, any_value(account) AS account,
       coalesce(any_value(retweeted_status) IS NOT NULL AND any_value(retweeted_status).full_text IS NOT NULL, false) AS retweet,
       coalesce(list_transform(any_value(entities).hashtags, lambda h: h.text), []::VARCHAR[]) AS hash_tags,
       coalesce(list_transform(any_value(entities).user_mentions, lambda m: m.screen_name), []::VARCHAR[]) AS user_mentions,
       CASE WHEN any_value(retweeted_status) IS NOT NULL AND any_value(retweeted_status).full_text IS NOT NULL
            THEN any_value(retweeted_status).full_text ELSE any_value(full_text) END AS tweet
FROM timeline_statuses
GROUP BY status_id, fetched_at
