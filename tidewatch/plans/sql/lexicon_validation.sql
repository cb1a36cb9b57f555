WITH t AS (
  SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed FROM lexicon_lines
), flags AS (
  SELECT t.line_id, t.lexicon, t.line_no, t.line,
         t.trimmed = '' AS blank,
         t.trimmed <> '' AND t.trimmed <> t.line AS padded,
         EXISTS (SELECT 1 FROM t o WHERE o.lexicon = t.lexicon AND o.line_id <> t.line_id AND o.trimmed = t.trimmed) AS duplicate,
         EXISTS (SELECT 1 FROM t o WHERE o.lexicon = t.lexicon AND o.trimmed <> t.trimmed
                 AND lower(o.trimmed) = lower(t.trimmed)) AS case_clash
  FROM t
)
SELECT line_id, lexicon, line_no, line,
       list_filter([CASE WHEN blank THEN 'blank' END, CASE WHEN padded THEN 'padded' END,
                    CASE WHEN duplicate THEN 'duplicate' END, CASE WHEN case_clash THEN 'case_clash' END],
                   lambda x: x IS NOT NULL) AS issues
FROM flags WHERE blank OR padded OR duplicate OR case_clash
