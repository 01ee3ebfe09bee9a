-- uses: timeline
SELECT run_id, sequence, repetition, make_timestamp(epoch_us(timestamp) // 60000000 * 60000000) AS minute,
       series, count(*) AS n_points, avg(value) AS mean_value, max(value) AS max_value
FROM timeline WHERE value IS NOT NULL GROUP BY ALL
