-- uses: daily_balances
SELECT account_rk, CAST(date_trunc('month', on_date) AS date) AS month_start, count(*) AS days,
       min(balance_out) AS min_balance, max(balance_out) AS max_balance,
       CAST(avg(balance_out) AS double) AS avg_balance,
       CAST(avg(balance_out_rub) AS double) AS avg_balance_rub
FROM daily_balances
WHERE balance_out IS NOT NULL
GROUP BY ALL
