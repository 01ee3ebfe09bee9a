-- uses: _figures, step_stats
SELECT f.*, s.envoy_overhead_avg, s.envoy_overhead_std, s.gpu_util_avg, s.gpu_util_std
FROM _figures f LEFT JOIN step_stats s USING (run_id, sequence, repetition, step_idx)
