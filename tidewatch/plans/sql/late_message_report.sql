SELECT message_id, any_value(event_ts) AS event_ts, any_value(publish_ts) AS publish_ts,
       (epoch_us(any_value(publish_ts)) - epoch_us(any_value(event_ts))) / 1000000.0 AS lateness_seconds,
       date_trunc('minute', any_value(event_ts)) AS event_minute
FROM feed_messages
WHERE event_ts IS NOT NULL AND epoch_us(publish_ts) - epoch_us(event_ts) > 60000000
GROUP BY message_id
