-- uses: _plan_steps
WITH l AS (SELECT DISTINCT run_id, sequence, repetition, step_idx, job_name, started_at FROM step_log)
SELECT l.*, p.step.mode AS mode, p.step.n_clients AS n_clients, p.step.n_servers AS n_servers,
       p.step.request_count AS request_count,
       coalesce(p.step.restart_servers, true) AS restart_servers
FROM l LEFT JOIN _plan_steps p USING (run_id, sequence, step_idx)
