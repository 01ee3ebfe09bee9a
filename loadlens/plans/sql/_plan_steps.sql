WITH p AS (SELECT DISTINCT ON (run_id, sequence) * FROM experiment_plans)
SELECT run_id, sequence, (generate_subscripts(steps, 1) - 1)::INT AS step_idx,
       unnest(steps) AS step
FROM p
