WITH latest AS (
  SELECT * FROM client_logs
  QUALIFY row_number() OVER (PARTITION BY run_id, sequence, repetition, step_idx, pod_name
                             ORDER BY collected_at DESC, log_id DESC) = 1
), lines AS (
  SELECT run_id, sequence, repetition, step_idx, pod_name,
         trim(unnest(string_split(log_text, chr(10))), ' ' || chr(9) || chr(13)) AS line FROM latest
), p AS (SELECT *, regexp_replace(line, '[0-9]+', '#', 'g') AS pattern FROM lines WHERE line <> '')
SELECT run_id, pattern, count(*)::BIGINT AS n_lines,
       count(DISTINCT (sequence, repetition, step_idx, pod_name)) AS n_pods,
       count(DISTINCT (sequence, repetition, step_idx, pod_name)) / any_value(pods) AS pod_share,
       min(line) AS example
FROM p JOIN (SELECT run_id, count(*) AS pods FROM latest GROUP BY run_id) USING (run_id)
GROUP BY run_id, pattern
