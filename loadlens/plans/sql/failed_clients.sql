-- uses: _figures, _ended, _plan_steps
WITH e AS (
  SELECT run_id, sequence, repetition, step_idx, pod_name,
         coalesce(regexp_matches(log_text, '(?m)^error:'), false) AS has_error
  FROM client_logs
  QUALIFY row_number() OVER (PARTITION BY run_id, sequence, repetition, step_idx, pod_name
                             ORDER BY collected_at DESC, log_id DESC) = 1
), a AS (
  SELECT f.run_id, f.sequence, f.repetition, f.step_idx, count(DISTINCT f.pod_name) AS n_pods,
         count(*) FILTER (WHERE batch_size IS NULL AND throughput_ips IS NULL AND avg_latency_us IS NULL
           AND p50_latency_us IS NULL AND p90_latency_us IS NULL AND p95_latency_us IS NULL
           AND p99_latency_us IS NULL AND avg_request_latency_us IS NULL AND overhead_us IS NULL
           AND queue_us IS NULL AND compute_input_us IS NULL AND compute_infer_us IS NULL
           AND compute_output_us IS NULL) AS n_without_figures,
         count(*) FILTER (WHERE e.has_error) AS n_error_logs
  FROM _figures f LEFT JOIN e USING (run_id, sequence, repetition, step_idx, pod_name)
  GROUP BY ALL
)
SELECT a.run_id, a.sequence, a.repetition, a.step_idx, p.step.n_clients AS n_clients, a.n_pods,
       a.n_without_figures, a.n_error_logs, en.outcome
FROM a LEFT JOIN _plan_steps p USING (run_id, sequence, step_idx)
LEFT JOIN _ended en USING (run_id, sequence, repetition, step_idx)
