-- uses: _ended
WITH w AS (
  SELECT *, lag(coalesce(completed_at, started_at)) OVER (
              PARTITION BY run_id ORDER BY started_at, sequence, repetition, step_idx) AS window_start
  FROM _ended
),
snaps AS (
  SELECT w.run_id, w.sequence, w.repetition, w.step_idx, d.ts,
         coalesce(d.available_replicas, 0) AS avail, w.n_servers, w.restart_servers
  FROM w JOIN deployment_status d
    ON d.run_id = w.run_id AND d.deployment = 'infer-fleet'
   AND (w.window_start IS NULL OR d.ts > w.window_start) AND d.ts <= w.started_at
),
drained AS (
  SELECT *, min(ts) FILTER (WHERE avail = 0) OVER (
              PARTITION BY run_id, sequence, repetition, step_idx) AS drained_at
  FROM snaps
),
ready AS (
  SELECT run_id, sequence, repetition, step_idx, min(ts) AS ready_at
  FROM drained
  WHERE avail >= n_servers AND (NOT restart_servers OR ts >= drained_at)
  GROUP BY ALL
)
SELECT w.run_id, w.sequence, w.repetition, w.step_idx, w.n_servers, w.restart_servers,
       w.window_start, r.ready_at
FROM w LEFT JOIN ready r USING (run_id, sequence, repetition, step_idx)
