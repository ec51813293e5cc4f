-- uses: daily_turnover, daily_accounts
SELECT month_start, prefix,
       row_number() OVER (PARTITION BY month_start, prefix ORDER BY turnover_rub DESC, account_rk)
           AS place,
       account_rk, turnover_rub,
       sum(turnover_rub) OVER (PARTITION BY month_start, prefix) AS prefix_turnover_rub
FROM (
    SELECT CAST(date_trunc('month', on_date) AS date) AS month_start, prefix, account_rk,
           sum(coalesce(debet_amount_rub, 0) + coalesce(credit_amount_rub, 0)) AS turnover_rub
    FROM daily_turnover
    JOIN daily_accounts USING (account_rk, on_date)
    GROUP BY ALL
)
QUALIFY place <= 10
