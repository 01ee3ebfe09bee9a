-- uses: live_metrics
SELECT run_id, sequence, repetition, timestamp, 'clients' AS series, running_clients::DOUBLE AS value FROM live_metrics
UNION ALL SELECT run_id, sequence, repetition, timestamp, 'servers', running_servers::DOUBLE FROM live_metrics
UNION ALL SELECT run_id, sequence, repetition, timestamp, 'latency_ms', total_latency FROM live_metrics
UNION ALL SELECT run_id, sequence, repetition, timestamp, 'gpu_percent', gpu_util * 100.0 FROM live_metrics
