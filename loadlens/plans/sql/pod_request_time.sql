-- uses: request_time_ratio
SELECT run_id, family, coalesce(labels['pod'], '') AS pod, t, count(*) AS n_series,
       CASE WHEN count(mean_ms) = count(*) THEN sum(mean_ms) END AS pod_ms
FROM request_time_ratio
WHERE labels['release'] = 'infer-fleet'
  AND (family = 'envoy_cluster_upstream_rq_time'
       OR labels['envoy_http_conn_manager_prefix'] = 'ingress_grpc')
GROUP BY ALL
