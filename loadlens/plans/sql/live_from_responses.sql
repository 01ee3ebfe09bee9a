WITH r AS (SELECT DISTINCT * FROM metric_responses),
d AS (
  SELECT run_id, query, eval_ts,
         unnest(CASE WHEN http_status = 200 AND json_valid(body) THEN
                CASE WHEN json_type(body, '$.data.result') = 'ARRAY'
                     THEN json_extract(body, '$.data.result[*]') END END) AS item
  FROM r
), i AS (SELECT run_id, query, eval_ts, json_extract_string(item, '$.value[1]') AS value_text FROM d),
v AS (SELECT run_id, query, eval_ts, count(*) AS n_values,
             sum(TRY_CAST(value_text AS DOUBLE)) AS s, avg(TRY_CAST(value_text AS DOUBLE)) AS m
      FROM i WHERE value_text IS NOT NULL AND value_text NOT IN ('NaN', '0') GROUP BY ALL)
SELECT k.run_id, k.query, k.eval_ts, coalesce(v.n_values, 0) AS n_values,
       CASE WHEN v.n_values > 0 THEN
            CASE WHEN k.query IN ('envoy_overhead', 'total_latency') THEN v.s
                 WHEN k.query = 'gpu_utilization' THEN v.m END END AS value
FROM (SELECT DISTINCT run_id, query, eval_ts FROM r) k LEFT JOIN v USING (run_id, query, eval_ts)
