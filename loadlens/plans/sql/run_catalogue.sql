WITH m AS (
  SELECT path, line_no,
         regexp_extract(path, '(?:^|/)(multiseq_(\d{8})_(\d{6}))/([^/]+)/(results|live_metrics)_rep(\d+)\.csv$',
                        ['run', 'd', 't', 'sequence', 'kind', 'rep']) AS g
  FROM archive_lines
  WHERE regexp_matches(path, '(?:^|/)(multiseq_(\d{8})_(\d{6}))/([^/]+)/(results|live_metrics)_rep(\d+)\.csv$')
)
SELECT path, any_value(g.run) AS run_id,
       TRY_CAST(strptime(any_value(g.d) || any_value(g.t), '%Y%m%d%H%M%S') AS TIMESTAMP) AS run_ts,
       any_value(g.sequence) AS sequence, any_value(g.kind) AS kind,
       TRY_CAST(any_value(g.rep) AS INT) AS repetition,
       count(*) AS n_lines, count(*) FILTER (WHERE line_no > 1) AS n_data_lines
FROM m GROUP BY path
