-- uses: stream_posting_intake
WITH lines AS (
    SELECT CAST(date_trunc('month', oper_date) AS date) AS month_start,
           greatest(received_on - last_day(oper_date), 0) AS days_after_month
    FROM stream_posting_intake
)
SELECT DISTINCT month_start, days_after_month,
       count(*) OVER (PARTITION BY month_start, days_after_month) AS postings,
       cume_dist() OVER (PARTITION BY month_start ORDER BY days_after_month) AS complete_share
FROM lines
