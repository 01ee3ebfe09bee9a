-- uses: _ended, _ticks, _signals
WITH j AS (
  SELECT e.run_id, e.sequence, e.repetition, e.step_idx,
         nullif(s.envoy_overhead, 0) AS o, nullif(s.gpu_util, 0) AS g
  FROM _ended e LEFT JOIN _ticks k USING (run_id, sequence, repetition, step_idx)
       LEFT JOIN _signals s ON s.run_id = k.run_id AND s.t = k.t
)
SELECT run_id, sequence, repetition, step_idx,
       count(o) AS n_overhead, avg(o) AS envoy_overhead_avg, stddev_pop(o) AS envoy_overhead_std,
       count(g) AS n_gpu, avg(g) AS gpu_util_avg, stddev_pop(g) AS gpu_util_std
FROM j GROUP BY ALL
