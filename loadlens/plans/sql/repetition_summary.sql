-- uses: _figures, live_metrics
WITH r AS (SELECT run_id, sequence, repetition, count(*) AS n_result_rows,
                  avg(avg_latency_us) / 1000.0 AS avg_latency_ms
           FROM _figures GROUP BY ALL),
     l AS (SELECT run_id, sequence, repetition, count(*) AS n_live_rows,
                  avg(gpu_util) * 100.0 AS gpu_util_percent
           FROM live_metrics GROUP BY ALL)
SELECT run_id, sequence, repetition, n_result_rows, n_live_rows, avg_latency_ms, gpu_util_percent
FROM r JOIN l USING (run_id, sequence, repetition)
