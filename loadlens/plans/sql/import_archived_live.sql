WITH f AS (
  SELECT path, line_no, line,
         regexp_extract(path, '([^/]+)/([^/]+)/live_metrics_rep(\d+)\.csv$', 1) AS run_id,
         regexp_extract(path, '([^/]+)/([^/]+)/live_metrics_rep(\d+)\.csv$', 2) AS sequence,
         TRY_CAST(regexp_extract(path, '([^/]+)/([^/]+)/live_metrics_rep(\d+)\.csv$', 3) AS INT) AS repetition,
         string_split(line, ',') AS x
  FROM archive_lines
  WHERE regexp_matches(path, '([^/]+)/([^/]+)/live_metrics_rep(\d+)\.csv$') AND line_no > 1
)
SELECT run_id, sequence, repetition, line_no,
       TRY_CAST(x[1] AS TIMESTAMP) AS timestamp,
       trunc(TRY_CAST(x[2] AS DOUBLE))::BIGINT AS running_clients,
       trunc(TRY_CAST(x[3] AS DOUBLE))::BIGINT AS running_servers,
       TRY_CAST(x[4] AS DOUBLE) AS envoy_overhead, TRY_CAST(x[5] AS DOUBLE) AS gpu_util,
       TRY_CAST(x[6] AS DOUBLE) AS total_latency
FROM f WHERE len(x) = 6
