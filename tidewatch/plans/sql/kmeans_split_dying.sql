WITH stats AS (
  SELECT model_name, max(weight) AS max_w, min(weight) AS min_w
  FROM model_centers GROUP BY model_name
), heavy AS (
  SELECT model_name, cluster_id AS largest, center AS heavy_center FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY weight DESC, cluster_id) AS rn FROM model_centers
  ) WHERE rn = 1
), light AS (
  SELECT model_name, cluster_id AS smallest FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY weight, cluster_id) AS rn FROM model_centers
  ) WHERE rn = 1
), flagged AS (
  SELECT m.*, s.max_w, s.min_w, h.largest, h.heavy_center, l.smallest,
         s.min_w < 1e-8 * s.max_w AS do_split
  FROM model_centers m JOIN stats s USING (model_name) JOIN heavy h USING (model_name) JOIN light l USING (model_name)
)
SELECT model_name, cluster_id,
       CASE WHEN do_split AND (cluster_id = largest OR cluster_id = smallest) THEN (max_w + min_w) / 2.0 ELSE weight END AS weight,
       CASE WHEN do_split AND cluster_id = largest
              THEN list_transform(heavy_center, lambda x: x + 1e-14 * greatest(abs(x), 1.0))
            WHEN do_split AND cluster_id = smallest
              THEN list_transform(heavy_center, lambda x: x - 1e-14 * greatest(abs(x), 1.0))
            ELSE center END AS center,
       do_split AND (cluster_id = largest OR cluster_id = smallest) AS split
FROM flagged
