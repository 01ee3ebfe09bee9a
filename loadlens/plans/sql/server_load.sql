-- uses: _ended
WITH s AS (
  SELECT run_id, metric, list_sort(map_entries(labels)) AS sk, coalesce(labels['pod'], '') AS server, ts, max(value) AS value
  FROM metric_samples
  WHERE metric IN ('nv_inference_request_success', 'nv_inference_queue_duration_us', 'nv_inference_compute_infer_duration_us')
    AND isfinite(value)
  GROUP BY ALL
), g AS (
  SELECT *, lag(value) OVER (PARTITION BY run_id, metric, sk ORDER BY ts) AS before FROM s
), p AS (
  SELECT e.run_id, e.sequence, e.repetition, e.step_idx, server, metric,
         sum(CASE WHEN value < before THEN value ELSE value - before END) AS growth
  FROM _ended e JOIN g ON g.run_id = e.run_id AND g.ts > e.started_at AND g.ts <= e.ended_at AND before IS NOT NULL
  GROUP BY ALL
), w AS (
  SELECT run_id, sequence, repetition, step_idx, server, max(growth) FILTER (metric LIKE '%success') AS requests,
         max(growth) FILTER (metric LIKE '%queue%') AS queue, max(growth) FILTER (metric LIKE '%compute%') AS compute
  FROM p GROUP BY ALL
)
SELECT run_id, sequence, repetition, step_idx, server, requests,
       requests / nullif(sum(requests) OVER (PARTITION BY run_id, sequence, repetition, step_idx), 0) AS share,
       queue / nullif(requests, 0) / 1000 AS queue_ms, compute / nullif(requests, 0) / 1000 AS compute_ms
FROM w WHERE requests IS NOT NULL
