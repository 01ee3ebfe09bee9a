-- uses: live_metrics
WITH s AS (SELECT run_id, sequence, repetition, min(timestamp) AS start FROM live_metrics GROUP BY ALL)
SELECT run_id, sequence, count(*) AS n_repetitions, min(start) AS first_start, max(start) AS last_start,
       min(start) - INTERVAL 7 MINUTE AS padded_start
FROM s GROUP BY run_id, sequence
