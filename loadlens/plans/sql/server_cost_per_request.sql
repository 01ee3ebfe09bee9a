-- uses: _measures, _ended
SELECT m.run_id, m.sequence, m.repetition, m.step_idx,
       (5.0 * sum(coalesce(m.running_servers, 0)))::DOUBLE AS server_seconds,
       any_value(e.n_clients)::BIGINT * coalesce(any_value(e.request_count), 5000) AS requests,
       (5.0 * sum(coalesce(m.running_servers, 0)))::DOUBLE
         / (any_value(e.n_clients)::BIGINT * coalesce(any_value(e.request_count), 5000)) * 1000 AS server_seconds_per_1k
FROM _measures m JOIN _ended e USING (run_id, sequence, repetition, step_idx)
GROUP BY m.run_id, m.sequence, m.repetition, m.step_idx
