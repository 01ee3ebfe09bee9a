-- uses: _ended
SELECT e.run_id, e.sequence, e.repetition, e.step_idx, m.metric, m.instance, m.labels, m.ts, m.value
FROM metric_samples m JOIN _ended e
  ON m.run_id = e.run_id AND m.ts >= e.started_at AND m.ts < e.ended_at
