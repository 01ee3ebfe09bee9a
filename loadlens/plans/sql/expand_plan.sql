WITH p AS (SELECT DISTINCT ON (run_id, sequence) * FROM experiment_plans),
r AS (
  SELECT run_id, sequence, steps,
         unnest(CASE WHEN coalesce(repetitions, 1) >= 1
                     THEN range(coalesce(start_rep, 0), coalesce(start_rep, 0) + coalesce(repetitions, 1))
                     ELSE []::BIGINT[] END) AS repetition
  FROM p
),
s AS (
  SELECT run_id, sequence, repetition::INT AS repetition,
         (generate_subscripts(steps, 1) - 1)::INT AS step_idx, unnest(steps) AS st
  FROM r
)
SELECT run_id, sequence, repetition, step_idx, st.mode AS mode, st.n_clients AS n_clients,
       st.n_servers AS n_servers, coalesce(st.request_count, 5000) AS request_count,
       coalesce(st.restart_servers, true) AS restart_servers,
       CASE st.mode WHEN 'autoscaled' THEN 1 WHEN 'fixed' THEN st.n_servers END AS min_replicas,
       CASE st.mode WHEN 'autoscaled' THEN 10 WHEN 'fixed' THEN st.n_servers END AS max_replicas,
       coalesce(st.mode IN ('fixed', 'autoscaled'), false) AS valid
FROM s
