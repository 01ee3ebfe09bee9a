-- uses: _figures
SELECT run_id, sequence, repetition, step_idx, count(*) AS n_pods,
       avg(avg_latency_us) AS avg_latency_us, avg(avg_request_latency_us) AS avg_request_latency_us,
       avg(queue_us) AS queue_us, avg(compute_infer_us) AS compute_infer_us,
       avg(avg_latency_us - avg_request_latency_us) AS outside_server_us
FROM _figures GROUP BY ALL
