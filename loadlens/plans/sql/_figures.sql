-- uses: _plan_steps
WITH latest AS (
  SELECT * FROM client_logs
  QUALIFY row_number() OVER (PARTITION BY run_id, sequence, repetition, step_idx, pod_name
                             ORDER BY collected_at DESC, log_id DESC) = 1
)
SELECT l.run_id, l.sequence, l.repetition, l.step_idx, l.pod_name,
       p.step.n_clients AS n_clients, p.step.mode AS mode, p.step.n_servers AS n_servers,
       TRY_CAST(regexp_extract(log_text, 'Batch size:\s+(\d+)', 1) AS BIGINT) AS batch_size,
       TRY_CAST(regexp_extract(log_text, 'Throughput:\s+([\d.]+)\s+infer/sec', 1) AS DOUBLE) AS throughput_ips,
       TRY_CAST(regexp_extract(log_text, 'Avg latency:\s+(\d+)\s+usec', 1) AS BIGINT) AS avg_latency_us,
       TRY_CAST(regexp_extract(log_text, 'p50 latency:\s+(\d+)\s+usec', 1) AS BIGINT) AS p50_latency_us,
       TRY_CAST(regexp_extract(log_text, 'p90 latency:\s+(\d+)\s+usec', 1) AS BIGINT) AS p90_latency_us,
       TRY_CAST(regexp_extract(log_text, 'p95 latency:\s+(\d+)\s+usec', 1) AS BIGINT) AS p95_latency_us,
       TRY_CAST(regexp_extract(log_text, 'p99 latency:\s+(\d+)\s+usec', 1) AS BIGINT) AS p99_latency_us,
       TRY_CAST(regexp_extract(log_text, 'Avg request latency:\s+(\d+)\s+usec', 1) AS BIGINT) AS avg_request_latency_us,
       TRY_CAST(regexp_extract(log_text, 'overhead\s+(\d+)\s+usec', 1) AS BIGINT) AS overhead_us,
       TRY_CAST(regexp_extract(log_text, 'queue\s+(\d+)\s+usec', 1) AS BIGINT) AS queue_us,
       TRY_CAST(regexp_extract(log_text, 'compute input\s+(\d+)\s+usec', 1) AS BIGINT) AS compute_input_us,
       TRY_CAST(regexp_extract(log_text, 'compute infer\s+(\d+)\s+usec', 1) AS BIGINT) AS compute_infer_us,
       TRY_CAST(regexp_extract(log_text, 'compute output\s+(\d+)\s+usec', 1) AS BIGINT) AS compute_output_us
FROM latest l LEFT JOIN _plan_steps p USING (run_id, sequence, step_idx)
