-- uses: _ended
WITH latest AS (
  SELECT * FROM client_logs
  QUALIFY row_number() OVER (PARTITION BY run_id, sequence, repetition, step_idx, pod_name
                             ORDER BY collected_at DESC, log_id DESC) = 1
), c AS (
  SELECT run_id, sequence, repetition, step_idx, count(n) AS n_reporting, sum(n)::BIGINT AS client_requests
  FROM (SELECT *, TRY_CAST(regexp_extract(log_text, 'Request count:\s+(\d+)', 1) AS BIGINT) AS n FROM latest)
  GROUP BY ALL
), s AS (
  SELECT run_id, list_sort(map_entries(labels)) AS sk, ts, max(value) AS value
  FROM metric_samples
  WHERE metric = 'envoy_http_downstream_rq_time_count' AND labels['release'] = 'infer-fleet'
    AND labels['envoy_http_conn_manager_prefix'] = 'ingress_grpc' AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY ALL
), g AS (
  SELECT run_id, ts, value, lag(value) OVER (PARTITION BY run_id, sk ORDER BY ts) AS before FROM s
), p AS (
  SELECT e.run_id, e.sequence, e.repetition, e.step_idx,
         sum(CASE WHEN g.value < g.before THEN g.value ELSE g.value - g.before END) AS proxy_requests
  FROM _ended e JOIN g ON g.run_id = e.run_id AND g.ts > e.started_at AND g.ts <= e.ended_at AND g.before IS NOT NULL
  GROUP BY ALL
)
SELECT e.run_id, e.sequence, e.repetition, e.step_idx, e.n_clients::BIGINT * coalesce(e.request_count, 5000) AS planned_requests,
       coalesce(c.n_reporting, 0) AS n_reporting, c.client_requests, p.proxy_requests,
       p.proxy_requests / nullif(c.client_requests, 0) AS proxy_ratio
FROM _ended e LEFT JOIN c USING (run_id, sequence, repetition, step_idx) LEFT JOIN p USING (run_id, sequence, repetition, step_idx)
