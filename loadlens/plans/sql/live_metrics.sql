-- uses: _measures
SELECT * FROM _measures
WHERE mode IS DISTINCT FROM 'autoscaled'
   OR (running_clients IS NOT NULL AND running_servers IS NOT NULL AND envoy_overhead IS NOT NULL
       AND gpu_util IS NOT NULL AND total_latency IS NOT NULL)
