-- uses: archived_tradeoff
WITH newest AS (SELECT max(split_part(path, '/', -3)) AS run_id FROM archive_lines
                WHERE regexp_matches(path, '/(results|live_metrics)_rep\d+\.csv$')),
keys AS (SELECT ['fixed_1', 'fixed_2', 'fixed_3', 'fixed_4', 'fixed_5', 'fixed_6', 'fixed_7',
                 'fixed_8', 'fixed_9', 'fixed_10', 'autoscaled'] AS k)
SELECT a.*, list_position(keys.k, a.sequence)::INT AS position
FROM archived_tradeoff a, newest, keys
WHERE a.run_id = newest.run_id AND list_position(keys.k, a.sequence) > 0
ORDER BY position
