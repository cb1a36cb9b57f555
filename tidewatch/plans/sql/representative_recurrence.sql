WITH slotted AS (
  SELECT *, floor(epoch_us(datetime) / 20000000) AS slot FROM cluster_snapshots
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY slot ORDER BY datetime DESC, entity_key DESC) AS rn FROM slotted
  ) WHERE rn = 1
), reps AS (
  SELECT DISTINCT entity_key, datetime, unnest(clusters).tweet AS tweet FROM kept
)
SELECT tweet, count(*) AS snapshots, min(datetime) AS first_seen, max(datetime) AS last_seen
FROM reps GROUP BY tweet
