-- uses: _steps
WITH j AS (
  SELECT s.*, js.ts,
         coalesce(js.succeeded, 0) = s.n_clients AS ok,
         coalesce(js.failed, 0) >= s.n_clients AS bad
  FROM _steps s LEFT JOIN job_status js ON js.run_id = s.run_id AND js.job_name = s.job_name
), a AS (
  SELECT run_id, sequence, repetition, step_idx,
         any_value(job_name) AS job_name, any_value(started_at) AS started_at,
         any_value(mode) AS mode, any_value(n_clients) AS n_clients,
         any_value(n_servers) AS n_servers, any_value(request_count) AS request_count,
         any_value(restart_servers) AS restart_servers,
         min(ts) FILTER (WHERE ok OR bad) AS completed_at,
         arg_min(CASE WHEN ok THEN 'succeeded' ELSE 'failed' END, ts) FILTER (WHERE ok OR bad) AS outcome,
         max(ts) AS last_snapshot
  FROM j GROUP BY run_id, sequence, repetition, step_idx
)
SELECT *, coalesce(completed_at, last_snapshot, started_at) AS ended_at FROM a
