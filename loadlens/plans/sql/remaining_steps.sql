-- uses: expand_plan
SELECT run_id, sequence, repetition, step_idx, mode, n_clients, n_servers, request_count,
       restart_servers, valid
FROM expand_plan e
WHERE NOT EXISTS (SELECT 1 FROM step_log l
                  WHERE l.run_id = e.run_id AND l.sequence = e.sequence
                    AND l.repetition = e.repetition AND l.step_idx = e.step_idx)
