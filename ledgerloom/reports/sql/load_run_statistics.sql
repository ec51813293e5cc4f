SELECT affected_table_name, CAST(start_timestamp AS date) AS run_date, count(*) AS attempts,
       count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (end_timestamp IS NULL) AS unfinished,
       sum(elapsed) AS total_seconds, max(elapsed) AS max_seconds
FROM (
    SELECT *, round((epoch_us(end_timestamp) - epoch_us(start_timestamp)) * 0.000001, 2) AS elapsed
    FROM load_log
)
GROUP BY ALL
