SELECT entity_key, datetime,
       'Window ending ' || strftime(datetime AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || ' for the past 60 seconds' || chr(10) ||
       CASE WHEN len(clusters) = 0 THEN 'No clusters in this window.'
            ELSE 'Clusters in this window:' || chr(10) ||
                 array_to_string(list_transform(clusters, lambda c: CAST(CAST(c.cluster_id AS BIGINT) AS VARCHAR) || ', ' || coalesce(c.tweet, '')), chr(10))
       END AS report
FROM cluster_snapshots
