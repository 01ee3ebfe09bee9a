-- uses: gpu_avg_over_time
SELECT run_id, coalesce(labels['gpu'], '') AS gpu, t, count(*) AS n_series,
       avg(avg_value) AS gpu_value
FROM gpu_avg_over_time GROUP BY ALL
