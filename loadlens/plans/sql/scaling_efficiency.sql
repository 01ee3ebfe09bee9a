-- uses: throughput_scaling
WITH p AS (
  SELECT run_id, sequence,
         coalesce(TRY_CAST(regexp_extract(sequence, '^fixed_(\d+)', 1) AS INT), 0) AS n_servers,
         max(total_throughput_ips) AS peak_throughput_ips
  FROM throughput_scaling WHERE starts_with(sequence, 'fixed_')
  GROUP BY run_id, sequence HAVING max(total_throughput_ips) IS NOT NULL
), b AS (SELECT run_id, peak_throughput_ips AS baseline_ips FROM p WHERE sequence = 'fixed_1')
SELECT p.run_id, p.sequence, p.n_servers, p.peak_throughput_ips, b.baseline_ips,
       CASE WHEN p.n_servers <> 0 AND b.baseline_ips <> 0
            THEN p.peak_throughput_ips / (p.n_servers * b.baseline_ips) END AS efficiency
FROM p LEFT JOIN b USING (run_id)
