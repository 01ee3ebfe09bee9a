-- uses: step_profile
WITH r AS (SELECT * FROM step_profile WHERE avg_latency_ms IS NOT NULL AND clients_per_server IS NOT NULL),
f AS (SELECT mode, count(*) AS n_steps, count(DISTINCT clients_per_server) AS nx,
             regr_slope(avg_latency_ms, clients_per_server) AS slope_ms,
             regr_intercept(avg_latency_ms, clients_per_server) AS intercept_ms
      FROM r GROUP BY mode),
res AS (SELECT r.mode, sum(power(r.avg_latency_ms - (f.intercept_ms + f.slope_ms * r.clients_per_server), 2)) AS ssr,
               sum(power(r.avg_latency_ms - m.my, 2)) AS sst
        FROM r JOIN f USING (mode) JOIN (SELECT mode, avg(avg_latency_ms) AS my FROM r GROUP BY mode) m USING (mode)
        GROUP BY r.mode)
SELECT f.mode, f.n_steps, f.intercept_ms, f.slope_ms,
       CASE WHEN res.sst > 1e-12 THEN 1 - res.ssr / res.sst END AS r2
FROM f JOIN res USING (mode) WHERE f.n_steps >= 2 AND f.nx >= 2
