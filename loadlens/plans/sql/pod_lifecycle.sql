SELECT run_id, pod_name, count(DISTINCT ts) AS n_snapshots, min(ts) AS first_seen,
       min(ts) FILTER (WHERE phase = 'Running') AS first_running, max(ts) AS last_seen,
       max(phase) FILTER (WHERE ts = lts) AS last_phase
FROM (SELECT *, max(ts) OVER (PARTITION BY run_id, pod_name) AS lts FROM pod_status)
GROUP BY run_id, pod_name
