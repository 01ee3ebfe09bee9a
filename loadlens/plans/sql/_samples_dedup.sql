SELECT run_id, metric, list_sort(map_entries(labels)) AS sk, any_value(labels) AS labels,
       epoch_us(ts) AS ts_us, max(value) AS value
FROM metric_samples
WHERE value IS NOT NULL
GROUP BY run_id, metric, list_sort(map_entries(labels)), epoch_us(ts)
