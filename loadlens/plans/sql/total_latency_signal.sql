-- uses: pod_request_time
SELECT run_id, t,
       count(*) FILTER (WHERE pod_ms IS NOT NULL AND pod_ms <> 0) AS n_pods,
       sum(pod_ms) FILTER (WHERE pod_ms IS NOT NULL AND pod_ms <> 0) AS total_latency
FROM pod_request_time
WHERE family = 'envoy_http_downstream_rq_time'
GROUP BY run_id, t
