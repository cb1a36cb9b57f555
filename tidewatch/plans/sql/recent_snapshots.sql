SELECT * FROM (
  SELECT 'clusters' AS kind,
         CAST(row_number() OVER (ORDER BY datetime DESC, entity_key DESC) AS INTEGER) AS rank,
         entity_key, datetime, CAST(len(clusters) AS INTEGER) AS items
  FROM cluster_snapshots
) WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'hashtags' AS kind,
         CAST(row_number() OVER (ORDER BY datetime DESC, entity_key DESC) AS INTEGER) AS rank,
         entity_key, datetime, CAST(len(hashtags) AS INTEGER) AS items
  FROM hashtag_snapshots
) WHERE rank <= 5
