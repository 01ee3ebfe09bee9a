SELECT run_id, ts, labels['job-name'] AS job_name, count(*) AS n_pods,
       count(*) FILTER (WHERE phase = 'Running') AS running
FROM pod_status WHERE labels['job-name'] IS NOT NULL
GROUP BY ALL
