WITH top AS (
  SELECT * FROM cluster_snapshots ORDER BY datetime DESC, entity_key DESC LIMIT 1
)
SELECT entity_key, datetime, CAST(pos AS INTEGER) AS position,
       CAST(clusters[pos].cluster_id AS INTEGER) AS cluster_id, clusters[pos].tweet AS tweet
FROM (SELECT entity_key, datetime, clusters, unnest(range(1, len(clusters) + 1)) AS pos FROM top)
UNION ALL
SELECT entity_key, datetime, NULL, NULL, NULL FROM top WHERE len(clusters) = 0
