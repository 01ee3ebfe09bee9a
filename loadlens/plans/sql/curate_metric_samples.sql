SELECT run_id, metric, instance, labels, ts, value FROM metric_samples
WHERE value IS NOT NULL AND NOT isnan(value)
QUALIFY row_number() OVER (PARTITION BY run_id, metric, list_sort(map_entries(labels)), ts
                           ORDER BY value DESC, instance ASC) = 1
