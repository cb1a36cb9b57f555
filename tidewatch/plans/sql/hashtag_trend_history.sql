WITH items AS (
  SELECT entity_key, datetime, pos, hashtags[pos].name AS name, hashtags[pos].occurrences AS occ
  FROM (SELECT entity_key, datetime, hashtags, unnest(range(1, len(hashtags) + 1)) AS pos
        FROM hashtag_snapshots WHERE hashtags IS NOT NULL)
)
SELECT name, count(DISTINCT entity_key) AS snapshots, CAST(min(pos) AS INTEGER) AS best_position,
       max(occ) AS max_occurrences, min(datetime) AS first_seen, max(datetime) AS last_seen
FROM items GROUP BY name
