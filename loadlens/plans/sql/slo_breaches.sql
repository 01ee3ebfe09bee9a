-- uses: live_metrics
WITH b AS (
  SELECT *, lag(timestamp) OVER w IS DISTINCT FROM timestamp - INTERVAL 5 SECOND AS begins
  FROM live_metrics WHERE total_latency > 50
  WINDOW w AS (PARTITION BY run_id, sequence, repetition, step_idx ORDER BY timestamp)
), n AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY run_id, sequence, repetition, step_idx ORDER BY timestamp) AS breach FROM b
)
SELECT run_id, sequence, repetition, step_idx, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(*) AS n_ticks, max(total_latency) AS peak_latency, avg(total_latency) AS mean_latency
FROM n GROUP BY run_id, sequence, repetition, step_idx, breach
