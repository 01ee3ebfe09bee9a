-- uses: gpu_by_label
SELECT run_id, t,
       count(*) FILTER (WHERE NOT isnan(gpu_value) AND gpu_value <> 0) AS n_groups,
       avg(gpu_value) FILTER (WHERE NOT isnan(gpu_value) AND gpu_value <> 0) AS gpu_util
FROM gpu_by_label GROUP BY run_id, t
