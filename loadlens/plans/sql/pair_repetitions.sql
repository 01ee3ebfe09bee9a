-- uses: _figures, live_metrics
WITH r AS (SELECT run_id, sequence, repetition, count(*) AS n_result_rows FROM _figures GROUP BY ALL),
     l AS (SELECT run_id, sequence, repetition, count(*) AS n_live_rows FROM live_metrics GROUP BY ALL)
SELECT coalesce(r.run_id, l.run_id) AS run_id, coalesce(r.sequence, l.sequence) AS sequence,
       coalesce(r.repetition, l.repetition) AS repetition,
       coalesce(n_result_rows, 0) AS n_result_rows, coalesce(n_live_rows, 0) AS n_live_rows,
       coalesce(n_result_rows, 0) > 0 AND coalesce(n_live_rows, 0) > 0 AS paired
FROM r FULL JOIN l ON r.run_id = l.run_id AND r.sequence = l.sequence AND r.repetition = l.repetition
