-- uses: _ended, _figures, _ticks, barrier_release, total_latency_signal, gpu_utilization
WITH l AS (
  SELECT run_id, sequence, repetition, step_idx, count(avg_latency_us) AS n FROM _figures GROUP BY ALL
), k AS (
  SELECT k.run_id, k.sequence, k.repetition, k.step_idx, count(*) AS n, count(t.total_latency) AS n_latency, count(g.gpu_util) AS n_gpu
  FROM _ticks k JOIN barrier_release b USING (run_id, sequence, repetition, step_idx)
  LEFT JOIN total_latency_signal t ON t.run_id = k.run_id AND t.t = k.t
  LEFT JOIN gpu_utilization g ON g.run_id = k.run_id AND g.t = k.t
  WHERE k.t >= b.released_at GROUP BY ALL
), c AS (
  SELECT e.run_id, e.sequence, e.repetition, e.step_idx, e.n_clients, e.outcome, coalesce(l.n, 0) AS n_usable_logs,
         coalesce(k.n, 0) AS n_ticks, coalesce(k.n_latency, 0) AS n_latency_ticks, coalesce(k.n_gpu, 0) AS n_gpu_ticks
  FROM _ended e LEFT JOIN l USING (run_id, sequence, repetition, step_idx) LEFT JOIN k USING (run_id, sequence, repetition, step_idx)
), r AS (
  SELECT *, list_filter([
    CASE WHEN outcome IS DISTINCT FROM 'succeeded' THEN 'not_succeeded' END,
    CASE WHEN n_clients IS NULL OR n_usable_logs < n_clients THEN 'missing_logs' END,
    CASE WHEN n_ticks = 0 OR n_latency_ticks < 0.9::DOUBLE * n_ticks THEN 'latency_gaps' END,
    CASE WHEN n_ticks = 0 OR n_gpu_ticks < 0.9::DOUBLE * n_ticks THEN 'gpu_gaps' END], lambda x: x IS NOT NULL) AS reasons
  FROM c
)
SELECT *, len(reasons) = 0 AS accepted FROM r
