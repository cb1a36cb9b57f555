SELECT DISTINCT status_id, fetched_at,
       coalesce(retweeted_status IS NOT NULL AND retweeted_status.full_text IS NOT NULL, false) AS retweet,
       CASE WHEN retweeted_status IS NOT NULL AND retweeted_status.full_text IS NOT NULL
            THEN retweeted_status.full_text ELSE full_text END AS tweet
FROM timeline_statuses
