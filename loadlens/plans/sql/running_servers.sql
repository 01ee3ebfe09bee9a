SELECT run_id, ts,
       count(*) FILTER (WHERE labels['app.kubernetes.io/component'] = 'inference-server') AS n_server_pods,
       count(*) FILTER (WHERE labels['app.kubernetes.io/component'] = 'inference-server'
                          AND phase = 'Running') AS running
FROM pod_status GROUP BY run_id, ts
