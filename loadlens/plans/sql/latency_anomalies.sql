-- uses: live_metrics
WITH v AS (SELECT *, median(total_latency) OVER w AS step_median
           FROM live_metrics WHERE total_latency IS NOT NULL
           WINDOW w AS (PARTITION BY run_id, sequence, repetition, step_idx)),
d AS (SELECT *, median(abs(total_latency - step_median)) OVER (PARTITION BY run_id, sequence, repetition, step_idx) AS mad FROM v)
SELECT run_id, sequence, repetition, step_idx, timestamp, total_latency, step_median,
       (total_latency - step_median) / (1.4826 * mad) AS robust_z
FROM d WHERE mad > 0 AND abs((total_latency - step_median) / (1.4826 * mad)) > 3
