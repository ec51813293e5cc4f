WITH attempts AS (
    SELECT *, lead(log_id) OVER in_order AS next_id, lead(end_timestamp) OVER in_order AS next_end,
           row_number() OVER in_order AS position,
           position - row_number() OVER (
               PARTITION BY affected_table_name, status ORDER BY start_timestamp, log_id) AS run
    FROM load_log
    WHERE status IN ('SUCCESS', 'FAILED')
    WINDOW in_order AS (PARTITION BY affected_table_name ORDER BY start_timestamp, log_id)
)
SELECT first(log_id ORDER BY position) AS first_log_id, affected_table_name,
       min(start_timestamp) AS started_at, count(*) AS failures,
       last(error_message ORDER BY position) AS last_error,
       last(next_id ORDER BY position) AS recovery_log_id,
       last(next_end ORDER BY position) AS recovered_at
FROM attempts
WHERE status = 'FAILED'
GROUP BY affected_table_name, run
