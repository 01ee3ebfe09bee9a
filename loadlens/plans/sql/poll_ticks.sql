-- uses: _ticks
SELECT run_id, sequence, repetition, step_idx, t FROM _ticks
