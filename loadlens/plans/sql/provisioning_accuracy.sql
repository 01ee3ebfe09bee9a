-- uses: _measures, latency_model
WITH t AS (
  SELECT run_id, sequence, repetition, step_idx, running_servers,
         coalesce((SELECT min(s) FROM range(1, 11) r(s)
                   WHERE f.intercept_ms + f.slope_ms * m.running_clients / s <= 50), 10) AS needed
  FROM _measures m, latency_model f
  WHERE f.mode = 'fixed' AND m.mode = 'autoscaled' AND running_clients >= 1 AND running_servers IS NOT NULL
)
SELECT run_id, sequence, repetition, step_idx, count(*) AS n_ticks, avg((running_servers < needed)::INT) AS under_share,
       avg((running_servers > needed)::INT) AS over_share, avg(greatest(needed - running_servers, 0)) AS missing_servers,
       avg(greatest(running_servers - needed, 0)) AS excess_servers
FROM t GROUP BY ALL
