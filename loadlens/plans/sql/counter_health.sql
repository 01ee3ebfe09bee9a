-- uses: counter_resets, scrape_gaps
WITH s AS (
  SELECT run_id, metric, list_sort(map_entries(labels)) AS sk, any_value(labels) AS labels,
         date_trunc('hour', ts) AS hour, count(DISTINCT ts) AS n_samples,
         count(DISTINCT ts) FILTER (WHERE isnan(value)) AS n_nan
  FROM metric_samples WHERE suffix(metric, '_sum') OR suffix(metric, '_count') GROUP BY run_id, metric, sk, hour
), r AS (
  SELECT run_id, metric, list_sort(map_entries(labels)) AS sk, date_trunc('hour', ts) AS hour, count(*) AS n
  FROM counter_resets GROUP BY ALL
), g AS (
  SELECT run_id, metric, list_sort(map_entries(labels)) AS sk, date_trunc('hour', gap_start) AS hour, count(*) AS n, sum(gap_s) AS gap_s
  FROM scrape_gaps GROUP BY ALL
)
SELECT run_id, metric, labels, hour, n_samples, n_nan, coalesce(r.n, 0) AS n_resets, coalesce(g.n, 0) AS n_gaps,
       coalesce(g.gap_s, 0) AS gap_s
FROM s LEFT JOIN r USING (run_id, metric, sk, hour) LEFT JOIN g USING (run_id, metric, sk, hour)
