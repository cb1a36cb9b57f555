WITH uses AS (
  SELECT 'stream_keywords' AS use, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS term, line_no
  FROM lexicon_lines WHERE lexicon = 'keywords'
  UNION ALL
  SELECT 'stopwords', regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), line_no
  FROM lexicon_lines WHERE lexicon = 'stopwords'
  UNION ALL
  SELECT 'accounts', regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), line_no
  FROM lexicon_lines WHERE lexicon = 'accounts'
  UNION ALL
  SELECT 'label_keywords', lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), line_no
  FROM lexicon_lines WHERE lexicon = 'keywords'
)
SELECT use, term, CAST(min(line_no) AS INTEGER) AS first_line, count(*) AS lines
FROM uses WHERE term <> '' GROUP BY use, term
