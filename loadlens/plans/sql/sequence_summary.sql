-- uses: repetition_summary
SELECT run_id, sequence, count(*) AS n_repetitions,
       avg(avg_latency_ms) AS avg_latency_ms_mean, stddev_samp(avg_latency_ms) AS avg_latency_ms_std,
       avg(gpu_util_percent) AS gpu_util_percent_mean,
       stddev_samp(gpu_util_percent) AS gpu_util_percent_std
FROM repetition_summary GROUP BY run_id, sequence
