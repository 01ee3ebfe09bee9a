SELECT s.sequence,
       CASE WHEN starts_with(s.sequence, 'fixed_') THEN 'fixed'
            WHEN s.sequence = 'autoscaled' THEN 'autoscaled' ELSE 'other' END AS family,
       CASE WHEN starts_with(s.sequence, 'fixed_')
            THEN coalesce(TRY_CAST(regexp_extract(s.sequence, '^fixed_(\d+)', 1) AS INT), 0) END AS n_servers,
       coalesce(l.label, s.sequence) AS label
FROM (SELECT DISTINCT sequence FROM experiment_plans) s LEFT JOIN sequence_labels l USING (sequence)
