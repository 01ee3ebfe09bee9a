-- uses: screen_steps, warmup_duration, step_profile, _measures, _steps
WITH a AS (
  SELECT run_id, sequence, repetition, step_idx, settled_at FROM screen_steps JOIN warmup_duration USING (run_id, sequence, repetition, step_idx) WHERE accepted
), m AS (
  SELECT run_id, sequence, repetition, step_idx, avg(gpu_util) AS gpu, avg(running_servers) AS servers
  FROM _measures JOIN a USING (run_id, sequence, repetition, step_idx) WHERE timestamp >= settled_at GROUP BY ALL
), s AS (
  SELECT a.*, st.mode, st.n_servers, st.n_clients, p.avg_latency_ms, p.p99_latency_ms, p.total_throughput_ips, m.gpu, m.servers
  FROM a JOIN _steps st USING (run_id, sequence, repetition, step_idx) LEFT JOIN step_profile p USING (run_id, sequence, repetition, step_idx) LEFT JOIN m USING (run_id, sequence, repetition, step_idx)
)
SELECT mode, n_servers, n_clients, count(DISTINCT run_id) FILTER (settled_at IS NOT NULL) AS n_runs,
       count(settled_at) AS n_steps, count(*) FILTER (settled_at IS NULL) AS n_unsettled,
       avg(avg_latency_ms) FILTER (settled_at IS NOT NULL) AS avg_latency_ms,
       stddev_samp(avg_latency_ms) FILTER (settled_at IS NOT NULL) AS avg_latency_ms_std,
       avg(p99_latency_ms) FILTER (settled_at IS NOT NULL) AS p99_latency_ms,
       avg(total_throughput_ips) FILTER (settled_at IS NOT NULL) AS total_throughput_ips,
       avg(gpu) AS gpu_util, avg(servers) AS running_servers
FROM s GROUP BY mode, n_servers, n_clients
