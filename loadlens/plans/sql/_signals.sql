-- uses: total_latency_signal, proxy_overhead, gpu_utilization
SELECT coalesce(a.run_id, b.run_id, g.run_id) AS run_id, coalesce(a.t, b.t, g.t) AS t,
       a.total_latency, b.envoy_overhead, g.gpu_util
FROM total_latency_signal a
FULL JOIN proxy_overhead b ON a.run_id = b.run_id AND a.t = b.t
FULL JOIN gpu_utilization g ON coalesce(a.run_id, b.run_id) = g.run_id AND coalesce(a.t, b.t) = g.t
