SELECT time_bucket(INTERVAL 15 MINUTE, start_timestamp) - to_minutes(15 * back) AS window_start,
       affected_table_name, count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures,
       max(log_id) FILTER (status = 'FAILED') AS last_failed_log_id
FROM (SELECT *, unnest(range(4)) AS back FROM load_log)
GROUP BY ALL
HAVING failures >= 2
