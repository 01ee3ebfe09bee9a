-- uses: _archive_results, import_archived_live
WITH r AS (SELECT run_id, sequence, repetition, avg(avg_latency_us) / 1000.0 AS avg_latency_ms
           FROM _archive_results GROUP BY ALL),
l AS (SELECT run_id, sequence, repetition, avg(gpu_util) * 100.0 AS gpu_util_percent
      FROM import_archived_live GROUP BY ALL),
reps AS (SELECT * FROM r JOIN l USING (run_id, sequence, repetition)),
s AS (SELECT run_id, sequence, count(*) AS n_repetitions,
             avg(avg_latency_ms) AS avg_latency_ms_mean, stddev_samp(avg_latency_ms) AS avg_latency_ms_std,
             avg(gpu_util_percent) AS gpu_util_percent_mean,
             stddev_samp(gpu_util_percent) AS gpu_util_percent_std
      FROM reps GROUP BY run_id, sequence)
SELECT s.run_id, s.sequence,
       CASE WHEN starts_with(s.sequence, 'fixed_') THEN 'fixed'
            WHEN s.sequence = 'autoscaled' THEN 'autoscaled' ELSE 'other' END AS family,
       CASE WHEN starts_with(s.sequence, 'fixed_')
            THEN coalesce(TRY_CAST(regexp_extract(s.sequence, '^fixed_(\d+)', 1) AS INT), 0) END AS n_servers,
       coalesce(lb.label, s.sequence) AS label, s.n_repetitions, s.avg_latency_ms_mean,
       s.avg_latency_ms_std, s.gpu_util_percent_mean, s.gpu_util_percent_std
FROM s LEFT JOIN sequence_labels lb USING (sequence)
