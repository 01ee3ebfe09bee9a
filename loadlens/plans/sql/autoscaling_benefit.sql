-- uses: step_profile, server_cost_per_request
WITH s AS (
  SELECT p.n_clients, p.mode, CASE WHEN p.mode = 'fixed' THEN p.n_servers END AS servers, p.avg_latency_ms,
         CASE WHEN c.requests IS NOT NULL THEN c.server_seconds END AS secs,
         CASE WHEN c.server_seconds IS NOT NULL THEN c.requests END AS reqs
  FROM step_profile p LEFT JOIN server_cost_per_request c USING (run_id, sequence, repetition, step_idx)
  WHERE p.n_clients IS NOT NULL AND p.avg_latency_ms IS NOT NULL
    AND (p.mode = 'autoscaled' OR (p.mode = 'fixed' AND p.n_servers >= 1))
), f AS (
  SELECT n_clients, mode, servers, count(*) AS n_steps, avg(avg_latency_ms) AS latency,
         sum(secs) / nullif(sum(reqs), 0) * 1000 AS cost
  FROM s GROUP BY ALL
)
SELECT a.n_clients, a.n_steps, a.latency AS autoscaled_latency_ms, a.cost AS autoscaled_cost,
       m.servers AS match_servers, m.latency AS match_latency_ms, m.cost AS match_cost,
       1 - a.cost / nullif(m.cost, 0) AS saving
FROM f a LEFT JOIN f m ON m.n_clients = a.n_clients AND m.mode = 'fixed' AND m.latency <= a.latency
WHERE a.mode = 'autoscaled'
QUALIFY row_number() OVER (PARTITION BY a.n_clients ORDER BY m.servers) = 1
