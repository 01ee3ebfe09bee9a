-- uses: latency_model
WITH m AS (SELECT max(intercept_ms) AS a, max(slope_ms) AS b FROM latency_model WHERE mode = 'fixed'),
c AS (SELECT range::INT AS n_clients FROM range(1, 11)),
s AS (SELECT range::INT AS s FROM range(1, 11)),
ok AS (SELECT c.n_clients, min(s.s) AS min_servers FROM c, s, m
       WHERE m.a + m.b * c.n_clients / s.s <= 50 GROUP BY c.n_clients)
SELECT c.n_clients, ok.min_servers, m.a + m.b * c.n_clients / ok.min_servers AS predicted_latency_ms
FROM c LEFT JOIN ok USING (n_clients), m
