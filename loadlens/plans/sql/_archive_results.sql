WITH f AS (
  SELECT path, line_no, line,
         regexp_extract(path, '([^/]+)/([^/]+)/results_rep(\d+)\.csv$', 1) AS run_id,
         regexp_extract(path, '([^/]+)/([^/]+)/results_rep(\d+)\.csv$', 2) AS sequence,
         TRY_CAST(regexp_extract(path, '([^/]+)/([^/]+)/results_rep(\d+)\.csv$', 3) AS INT) AS repetition,
         string_split(line, ',') AS x
  FROM archive_lines
  WHERE regexp_matches(path, '([^/]+)/([^/]+)/results_rep(\d+)\.csv$') AND line_no > 1
)
SELECT run_id, sequence, repetition, line_no,
       trunc(TRY_CAST(x[1] AS DOUBLE))::INT AS n_clients, x[2] AS pod_name,
       trunc(TRY_CAST(x[3] AS DOUBLE))::BIGINT AS batch_size, TRY_CAST(x[4] AS DOUBLE) AS throughput_ips,
       trunc(TRY_CAST(x[5] AS DOUBLE))::BIGINT AS avg_latency_us,
       trunc(TRY_CAST(x[6] AS DOUBLE))::BIGINT AS p50_latency_us,
       trunc(TRY_CAST(x[7] AS DOUBLE))::BIGINT AS p90_latency_us,
       trunc(TRY_CAST(x[8] AS DOUBLE))::BIGINT AS p95_latency_us,
       trunc(TRY_CAST(x[9] AS DOUBLE))::BIGINT AS p99_latency_us,
       trunc(TRY_CAST(x[10] AS DOUBLE))::BIGINT AS avg_request_latency_us,
       trunc(TRY_CAST(x[11] AS DOUBLE))::BIGINT AS overhead_us,
       trunc(TRY_CAST(x[12] AS DOUBLE))::BIGINT AS queue_us,
       trunc(TRY_CAST(x[13] AS DOUBLE))::BIGINT AS compute_input_us,
       trunc(TRY_CAST(x[14] AS DOUBLE))::BIGINT AS compute_infer_us,
       trunc(TRY_CAST(x[15] AS DOUBLE))::BIGINT AS compute_output_us,
       TRY_CAST(x[16] AS DOUBLE) AS envoy_overhead_avg, TRY_CAST(x[17] AS DOUBLE) AS envoy_overhead_std,
       TRY_CAST(x[18] AS DOUBLE) AS gpu_util_avg, TRY_CAST(x[19] AS DOUBLE) AS gpu_util_std,
       x[20] AS mode, trunc(TRY_CAST(x[21] AS DOUBLE))::INT AS n_servers
FROM f WHERE len(x) = 22
