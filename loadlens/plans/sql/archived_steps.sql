-- uses: _archive_results
WITH c AS (
  SELECT *, row(n_clients, mode, n_servers, envoy_overhead_avg, envoy_overhead_std, gpu_util_avg, gpu_util_std)::VARCHAR AS config
  FROM _archive_results
), b AS (
  SELECT *, lag(config) OVER (PARTITION BY run_id, sequence, repetition ORDER BY line_no) IS DISTINCT FROM config AS begins FROM c
), n AS (
  SELECT *, (sum(begins::INT) OVER (PARTITION BY run_id, sequence, repetition ORDER BY line_no ROWS UNBOUNDED PRECEDING) - 1)::INT AS step_no
  FROM b
)
SELECT run_id, sequence, repetition, step_no, first(mode) AS mode, first(n_clients) AS n_clients, first(n_servers) AS n_servers,
       count(*) AS n_rows, avg(avg_latency_us) / 1000 AS avg_latency_ms, avg(p99_latency_us) / 1000 AS p99_latency_ms,
       sum(throughput_ips) AS total_throughput_ips, first(envoy_overhead_avg) AS envoy_overhead_avg, first(gpu_util_avg) AS gpu_util_avg
FROM n GROUP BY run_id, sequence, repetition, step_no
