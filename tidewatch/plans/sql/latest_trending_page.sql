WITH top AS (
  SELECT hashtags FROM hashtag_snapshots ORDER BY datetime DESC, entity_key DESC LIMIT 1
), lines AS (
  SELECT CAST(pos AS INTEGER) AS position,
         hashtags[pos].name || ' (' || CAST(hashtags[pos].occurrences AS VARCHAR) || ')' AS line
  FROM (SELECT hashtags, unnest(range(1, len(hashtags) + 1)) AS pos FROM top WHERE hashtags IS NOT NULL)
)
SELECT position, line FROM lines
UNION ALL
SELECT NULL, 'No trending hashtags at this time.' WHERE NOT EXISTS (SELECT 1 FROM lines)
