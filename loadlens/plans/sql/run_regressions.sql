-- uses: repetition_summary
WITH l AS (SELECT * FROM repetition_summary WHERE avg_latency_ms IS NOT NULL),
n AS (SELECT sequence, max(run_id) AS newest_run FROM l GROUP BY sequence),
a AS (
  SELECT l.sequence, n.newest_run,
         avg(avg_latency_ms) FILTER (WHERE run_id = newest_run) AS newest_latency_ms,
         count(DISTINCT run_id) FILTER (WHERE run_id <> newest_run) AS n_prior_runs,
         count(*) FILTER (WHERE run_id <> newest_run) AS n_prior_repetitions,
         avg(avg_latency_ms) FILTER (WHERE run_id <> newest_run) AS prior_mean_ms,
         stddev_samp(avg_latency_ms) FILTER (WHERE run_id <> newest_run) AS prior_std_ms
  FROM l JOIN n USING (sequence) GROUP BY l.sequence, n.newest_run
)
SELECT *, CASE WHEN prior_std_ms > 0 THEN (newest_latency_ms - prior_mean_ms) / prior_std_ms END AS z_score,
       coalesce(CASE WHEN prior_std_ms > 0 THEN (newest_latency_ms - prior_mean_ms) / prior_std_ms END > 3, false) AS regressed
FROM a
