-- uses: _figures
SELECT run_id, sequence, repetition, step_idx, count(*) AS n_pods,
       min(avg_latency_us) AS min_latency_us, max(avg_latency_us) AS max_latency_us,
       CASE WHEN min(avg_latency_us) <> 0 THEN max(avg_latency_us) / min(avg_latency_us) END AS spread_ratio,
       CASE WHEN avg(avg_latency_us) <> 0 THEN stddev_pop(avg_latency_us) / avg(avg_latency_us) END AS cv
FROM _figures WHERE avg_latency_us IS NOT NULL GROUP BY ALL
