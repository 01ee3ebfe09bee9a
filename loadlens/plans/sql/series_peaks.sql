-- uses: timeline
SELECT run_id, sequence, series, max(value) AS peak,
       CASE WHEN series = 'gpu_percent' THEN 100.0 WHEN max(value) > 0 THEN max(value) * 1.2
            ELSE 1.0 END AS bound
FROM timeline GROUP BY run_id, sequence, series
