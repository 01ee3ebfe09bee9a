-- uses: throughput_scaling, _figures, step_stats
WITH lat AS (SELECT run_id, sequence, repetition, step_idx,
                    avg(avg_latency_us) / 1000.0 AS avg_latency_ms, avg(p99_latency_us) / 1000.0 AS p99_latency_ms
             FROM _figures GROUP BY ALL)
SELECT t.run_id, t.sequence, t.repetition, t.step_idx, t.mode, t.n_clients, t.n_servers,
       CASE WHEN t.n_servers <> 0 THEN t.n_clients / t.n_servers END AS clients_per_server,
       lat.avg_latency_ms, lat.p99_latency_ms, t.total_throughput_ips, s.gpu_util_avg
FROM throughput_scaling t JOIN lat USING (run_id, sequence, repetition, step_idx)
LEFT JOIN step_stats s USING (run_id, sequence, repetition, step_idx)
