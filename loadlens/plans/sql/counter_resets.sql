WITH s AS (
  SELECT run_id, metric, list_sort(map_entries(labels)) AS sk, any_value(labels) AS labels, ts,
         max(value) AS value
  FROM metric_samples
  WHERE value IS NOT NULL AND NOT isnan(value) AND (suffix(metric, '_sum') OR suffix(metric, '_count'))
  GROUP BY run_id, metric, sk, ts
), p AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(value) OVER w AS prev_value
  FROM s WINDOW w AS (PARTITION BY run_id, metric, sk ORDER BY ts)
)
SELECT run_id, metric, labels, ts, prev_ts, prev_value, value FROM p WHERE value < prev_value
