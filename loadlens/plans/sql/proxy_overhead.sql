-- uses: pod_request_time
WITH d AS (SELECT * FROM pod_request_time WHERE family = 'envoy_http_downstream_rq_time'),
     u AS (SELECT * FROM pod_request_time WHERE family = 'envoy_cluster_upstream_rq_time'),
     p AS (SELECT d.run_id, d.t, d.pod, d.pod_ms - u.pod_ms AS diff
           FROM d JOIN u ON d.run_id = u.run_id AND d.t = u.t AND d.pod = u.pod)
SELECT run_id, t,
       count(*) FILTER (WHERE diff IS NOT NULL AND diff <> 0) AS n_pods,
       sum(diff) FILTER (WHERE diff IS NOT NULL AND diff <> 0) AS envoy_overhead
FROM p GROUP BY run_id, t
