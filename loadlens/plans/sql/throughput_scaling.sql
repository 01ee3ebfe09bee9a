-- uses: _figures
SELECT run_id, sequence, repetition, step_idx, any_value(mode) AS mode,
       any_value(n_clients) AS n_clients, any_value(n_servers) AS n_servers,
       count(throughput_ips) AS n_reporting, sum(throughput_ips) AS total_throughput_ips,
       CASE WHEN any_value(n_servers) <> 0 THEN sum(throughput_ips) / any_value(n_servers) END
         AS throughput_per_server
FROM _figures GROUP BY run_id, sequence, repetition, step_idx
