-- uses: _ended
SELECT run_id, sequence, repetition, step_idx, job_name, n_clients, started_at, completed_at,
       outcome, (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration_s
FROM _ended
