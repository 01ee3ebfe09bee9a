-- uses: live_from_responses, _signals
WITH f AS (
  SELECT r.run_id, query, CASE WHEN isfinite(value) THEN value END AS old,
         CASE query WHEN 'total_latency' THEN s.total_latency WHEN 'envoy_overhead' THEN s.envoy_overhead ELSE s.gpu_util END AS figure
  FROM live_from_responses r LEFT JOIN _signals s
    ON s.run_id = r.run_id AND epoch_us(s.t) = epoch_us(eval_ts) // 5000000 * 5000000
  WHERE query IN ('total_latency', 'envoy_overhead', 'gpu_utilization')
), b AS (SELECT *, CASE WHEN isfinite(figure) THEN figure END AS new FROM f)
SELECT run_id, query, count(*) AS n_polls, count(new - old) AS n_both,
       count(*) FILTER (old IS NOT NULL AND new IS NULL) AS n_recorded_only,
       count(*) FILTER (old IS NULL AND new IS NOT NULL) AS n_recomputed_only, avg(new - old) AS mean_diff,
       count(*) FILTER (abs(new - old) <= 0.1 * abs(old)) AS n_close
FROM b GROUP BY run_id, query
