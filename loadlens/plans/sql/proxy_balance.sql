-- uses: pod_request_time
SELECT run_id, t, count(*) AS n_pods, min(pod_ms) AS min_ms, max(pod_ms) AS max_ms,
       avg(pod_ms) AS mean_ms,
       CASE WHEN avg(pod_ms) <> 0 THEN stddev_pop(pod_ms) / avg(pod_ms) END AS cv
FROM pod_request_time
WHERE family = 'envoy_http_downstream_rq_time' AND pod_ms IS NOT NULL
GROUP BY run_id, t
