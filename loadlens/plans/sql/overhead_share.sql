-- uses: step_stats, _ticks, _signals
WITH t AS (SELECT k.run_id, k.sequence, k.repetition, k.step_idx, avg(nullif(s.total_latency, 0)) AS total_latency_avg
           FROM _ticks k LEFT JOIN _signals s ON s.run_id = k.run_id AND s.t = k.t GROUP BY ALL)
SELECT s.run_id, s.sequence, s.repetition, s.step_idx, s.envoy_overhead_avg, t.total_latency_avg,
       CASE WHEN t.total_latency_avg <> 0 THEN s.envoy_overhead_avg / t.total_latency_avg END AS overhead_share
FROM step_stats s LEFT JOIN t USING (run_id, sequence, repetition, step_idx)
