WITH s AS (
  SELECT DISTINCT run_id, metric, list_sort(map_entries(labels)) AS sk, ts FROM metric_samples
), l AS (
  SELECT s.*, lead(ts) OVER (PARTITION BY run_id, metric, sk ORDER BY ts) AS gap_end FROM s
)
SELECT run_id, metric, map_from_entries(sk) AS labels, ts AS gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(ts)) / 1e6 AS gap_s
FROM l WHERE (epoch_us(gap_end) - epoch_us(ts)) / 1e6 > 30
