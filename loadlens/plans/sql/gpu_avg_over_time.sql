-- uses: _samples_dedup
WITH grid AS (
  SELECT s.*, (ceil(ts_us / 5000000.0)::BIGINT + k) * 5000000 AS t_us
  FROM _samples_dedup s, range(0, 6) r(k)
  WHERE metric = 'nv_gpu_utilization'
)
SELECT run_id, any_value(labels) AS labels, make_timestamp(t_us) AS t, count(*) AS n_samples,
       avg(value) AS avg_value
FROM grid WHERE t_us < ts_us + 30000000
GROUP BY run_id, sk, t_us
