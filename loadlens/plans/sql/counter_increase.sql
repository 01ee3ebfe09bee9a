-- uses: _samples_dedup
WITH grid AS (
  SELECT s.*, (ceil(ts_us / 5000000.0)::BIGINT + k) * 5000000 AS t_us
  FROM _samples_dedup s, range(0, 6) r(k)
  WHERE suffix(metric, '_sum') OR suffix(metric, '_count')
),
win AS (
  SELECT run_id, metric, sk, any_value(labels) AS labels, t_us, count(*) AS n,
         min(ts_us) AS first_us, max(ts_us) AS last_us,
         list(value ORDER BY ts_us) AS vs
  FROM grid WHERE t_us < ts_us + 30000000
  GROUP BY run_id, metric, sk, t_us
  HAVING count(*) >= 2
),
raw AS (
  SELECT *,
    CASE WHEN list_bool_or(list_transform(vs, lambda x: isnan(x))) THEN 'NaN'::DOUBLE
         ELSE list_sum(list_transform(range(2, n + 1),
              lambda i: CASE WHEN vs[i] < vs[i - 1] THEN vs[i] ELSE vs[i] - vs[i - 1] END)) END AS raw_increase,
    (last_us - first_us) / 1e6 AS span,
    (last_us - first_us) / 1e6 / (n - 1) AS gap,
    (first_us - (t_us - 30000000)) / 1e6 AS head0,
    (t_us - last_us) / 1e6 AS tail0
  FROM win
),
edges AS (
  SELECT *,
    CASE WHEN head0 >= gap * 1.1 THEN gap / 2 ELSE head0 END AS head1,
    CASE WHEN tail0 >= gap * 1.1 THEN gap / 2 ELSE tail0 END AS tail1
  FROM raw
),
capped AS (
  SELECT *,
    CASE WHEN raw_increase > 0 AND span * vs[1] / raw_increase < head1
         THEN span * vs[1] / raw_increase ELSE head1 END AS head2
  FROM edges
)
SELECT run_id, metric, labels, make_timestamp(t_us) AS t, n AS n_samples, raw_increase,
       CASE WHEN isnan(raw_increase) THEN raw_increase
            ELSE raw_increase * (span + head2 + tail1) / span END AS increase
FROM capped
