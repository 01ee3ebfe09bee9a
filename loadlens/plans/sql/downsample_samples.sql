WITH s AS (
  SELECT run_id, metric, list_sort(map_entries(labels)) AS sk, any_value(labels) AS labels, ts, max(value) AS value
  FROM metric_samples WHERE isfinite(value) GROUP BY run_id, metric, sk, ts
), p AS (
  SELECT *, lag(value) OVER (PARTITION BY run_id, metric, sk ORDER BY ts) AS before,
         make_timestamp(epoch_us(ts) // 300000000 * 300000000) AS start
  FROM s
)
SELECT run_id, metric, any_value(labels) AS labels, start, count(*) AS n_samples, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS avg_value, arg_max(value, ts) AS last_value,
       CASE WHEN suffix(metric, '_sum') OR suffix(metric, '_count')
            THEN sum(CASE WHEN before IS NULL THEN 0 WHEN value < before THEN value ELSE value - before END) END AS increase
FROM p GROUP BY run_id, metric, sk, start
