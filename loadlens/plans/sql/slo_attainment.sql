-- uses: live_metrics
SELECT run_id, sequence, count(*) AS n_ticks, count(*) FILTER (WHERE total_latency <= 50) AS n_within,
       count(*) FILTER (WHERE total_latency <= 50) / count(*) AS attainment
FROM live_metrics WHERE total_latency IS NOT NULL GROUP BY ALL
