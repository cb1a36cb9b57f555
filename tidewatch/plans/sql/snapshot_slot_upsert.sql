WITH slotted AS (
  SELECT *, to_timestamp(floor(epoch_us(datetime) / 20000000) * 20) AS slot_start
  FROM cluster_snapshots
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY slot_start ORDER BY datetime DESC, entity_key DESC) AS rn,
         count(*) OVER (PARTITION BY slot_start) AS copies
  FROM slotted
)
SELECT slot_start, entity_key, datetime, clusters, copies FROM ranked WHERE rn = 1
