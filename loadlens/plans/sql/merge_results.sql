-- uses: _archive_results, logs_to_results
SELECT 'archive' AS source, run_id, sequence, repetition, NULL::INT AS step_idx, pod_name, n_clients,
       mode, n_servers, batch_size, throughput_ips, avg_latency_us, p50_latency_us, p90_latency_us,
       p95_latency_us, p99_latency_us, avg_request_latency_us, overhead_us, queue_us,
       compute_input_us, compute_infer_us, compute_output_us, envoy_overhead_avg,
       envoy_overhead_std, gpu_util_avg, gpu_util_std
FROM _archive_results
UNION ALL
SELECT 'logs', run_id, sequence, repetition, step_idx, pod_name, n_clients, mode, n_servers,
       batch_size, throughput_ips, avg_latency_us, p50_latency_us, p90_latency_us, p95_latency_us,
       p99_latency_us, avg_request_latency_us, overhead_us, queue_us, compute_input_us,
       compute_infer_us, compute_output_us, envoy_overhead_avg, envoy_overhead_std, gpu_util_avg,
       gpu_util_std
FROM logs_to_results
