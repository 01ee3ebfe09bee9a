-- uses: _ended
SELECT * EXCLUDE (tk), tk AS t_us, make_timestamp(tk) AS t
FROM (
  SELECT e.*, unnest(range(ceil(epoch_us(started_at) / 5000000.0)::BIGINT * 5000000,
                           epoch_us(ended_at), 5000000)) AS tk
  FROM _ended e
)
