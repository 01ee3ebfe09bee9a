-- uses: _ticks, _signals
WITH snap AS (
  SELECT run_id, ts, epoch_us(ts) AS ts_us,
         count(*) FILTER (WHERE labels['app.kubernetes.io/component'] = 'inference-server'
                            AND phase = 'Running') AS rs
  FROM pod_status GROUP BY run_id, ts
),
latest AS (
  SELECT k.run_id, k.sequence, k.repetition, k.step_idx, k.t_us,
         max(s.ts_us) AS snap_us, arg_max(s.rs, s.ts_us) AS running_servers
  FROM _ticks k JOIN snap s
    ON s.run_id = k.run_id AND s.ts_us > k.t_us - 30000000 AND s.ts_us <= k.t_us
  GROUP BY ALL
),
clients AS (
  SELECT run_id, epoch_us(ts) AS ts_us, labels['job-name'] AS job_name,
         count(*) FILTER (WHERE phase = 'Running') AS rc
  FROM pod_status WHERE labels['job-name'] IS NOT NULL GROUP BY ALL
)
SELECT k.run_id, k.sequence, k.repetition, k.step_idx, k.mode, k.t AS timestamp,
       CASE WHEN l.snap_us IS NOT NULL THEN coalesce(c.rc, 0) END::BIGINT AS running_clients,
       l.running_servers::BIGINT AS running_servers,
       sg.envoy_overhead, sg.gpu_util, sg.total_latency
FROM _ticks k
LEFT JOIN latest l USING (run_id, sequence, repetition, step_idx, t_us)
LEFT JOIN clients c ON c.run_id = k.run_id AND c.ts_us = l.snap_us AND c.job_name = k.job_name
LEFT JOIN _signals sg ON sg.run_id = k.run_id AND sg.t = k.t
