WITH ordered AS (
  SELECT export_row_id, account, tweet, CAST(row_number() OVER (ORDER BY export_row_id) - 1 AS INTEGER) AS position
  FROM corpus_export
)
SELECT 'head' AS section, position, export_row_id, account, tweet FROM ordered WHERE position < 5
UNION ALL
SELECT 'slice', position, export_row_id, account, tweet FROM ordered WHERE position BETWEEN 10 AND 19
