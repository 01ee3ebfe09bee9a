-- uses: decode_metric_responses
WITH r AS (
  SELECT run_id, query, count(*) AS n_responses,
         count(*) FILTER (WHERE http_status <> 200) AS n_http_errors,
         count(*) FILTER (WHERE http_status = 200 AND NOT CASE WHEN json_valid(body)
                          THEN coalesce(json_type(body, '$.data.result') = 'ARRAY', false)
                          ELSE false END) AS n_undecodable
  FROM metric_responses GROUP BY ALL
), i AS (
  SELECT run_id, query, count(*) AS n_items,
         count(*) FILTER (WHERE value_text IS NULL OR value_text IN ('NaN', '0')) AS n_dropped_values,
         count(*) FILTER (WHERE isinf(value)) AS n_infinite
  FROM decode_metric_responses GROUP BY ALL
)
SELECT r.*, coalesce(i.n_items, 0) AS n_items, coalesce(i.n_dropped_values, 0) AS n_dropped_values,
       coalesce(i.n_infinite, 0) AS n_infinite
FROM r LEFT JOIN i USING (run_id, query)
