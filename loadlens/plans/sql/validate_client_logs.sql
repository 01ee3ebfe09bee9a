WITH l AS (SELECT DISTINCT ON (log_id) * FROM client_logs),
f AS (
  SELECT log_id, run_id, pod_name, log_text,
    [regexp_extract(log_text, 'Batch size:\s+(\d+)', 1), regexp_extract(log_text, 'Throughput:\s+([\d.]+)\s+infer/sec', 1),
     regexp_extract(log_text, 'Avg latency:\s+(\d+)\s+usec', 1), regexp_extract(log_text, 'p50 latency:\s+(\d+)\s+usec', 1),
     regexp_extract(log_text, 'p90 latency:\s+(\d+)\s+usec', 1), regexp_extract(log_text, 'p95 latency:\s+(\d+)\s+usec', 1),
     regexp_extract(log_text, 'p99 latency:\s+(\d+)\s+usec', 1), regexp_extract(log_text, 'Avg request latency:\s+(\d+)\s+usec', 1),
     regexp_extract(log_text, 'overhead\s+(\d+)\s+usec', 1), regexp_extract(log_text, 'queue\s+(\d+)\s+usec', 1),
     regexp_extract(log_text, 'compute input\s+(\d+)\s+usec', 1), regexp_extract(log_text, 'compute infer\s+(\d+)\s+usec', 1),
     regexp_extract(log_text, 'compute output\s+(\d+)\s+usec', 1)] AS m
  FROM l
), g AS (
  SELECT *, list_transform(m, lambda x, i: CASE WHEN i = 2 THEN TRY_CAST(x AS DOUBLE) IS NOT NULL
                                              ELSE TRY_CAST(x AS BIGINT) IS NOT NULL END) AS ok
  FROM f
)
SELECT log_id, run_id, pod_name,
  CASE WHEN log_text IS NULL THEN 'null_text'
       WHEN NOT regexp_matches(log_text, '\S') THEN 'empty'
       WHEN list_bool_or(list_transform(list_zip(m, ok), lambda p: p[1] <> '' AND NOT p[2])) THEN 'bad_number'
       WHEN len(list_filter(ok, lambda x: x)) = 0 AND regexp_matches(log_text, '(?m)^error:') THEN 'error_only'
       WHEN len(list_filter(ok, lambda x: x)) = 0 THEN 'no_figures'
       WHEN len(list_filter(ok, lambda x: x)) < 13 THEN 'partial'
       ELSE 'ok' END AS status,
  coalesce(len(list_filter(ok, lambda x: x)), 0)::INT AS n_figures
FROM g
