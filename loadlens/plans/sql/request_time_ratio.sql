-- uses: counter_increase
WITH fam AS (
  SELECT *, regexp_replace(metric, '_(sum|count)$', '') AS family,
         suffix(metric, '_sum') AS is_sum, list_sort(map_entries(labels)) AS sk
  FROM counter_increase
  WHERE regexp_replace(metric, '_(sum|count)$', '') IN
        ('envoy_http_downstream_rq_time', 'envoy_cluster_upstream_rq_time')
)
SELECT s.run_id, s.family, s.labels, s.t,
       CASE WHEN isnan(s.increase) OR isnan(c.increase) OR c.increase = 0 THEN NULL
            ELSE s.increase / c.increase END AS mean_ms
FROM fam s JOIN fam c
  ON s.run_id = c.run_id AND s.family = c.family AND s.sk = c.sk AND s.t = c.t
 AND s.is_sum AND NOT c.is_sum
