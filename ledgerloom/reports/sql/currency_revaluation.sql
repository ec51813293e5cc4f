-- uses: daily_balances
SELECT today.account_rk, CAST(date_trunc('month', today.on_date) AS date) AS month_start,
       count(*) AS revaluation_days,
       sum(round(eve.balance_out * (today.rate - eve.rate), 8)) AS revaluation_rub
FROM daily_balances today
JOIN daily_balances eve ON eve.account_rk = today.account_rk AND eve.on_date = today.on_date - 1
WHERE today.balance_out IS NOT NULL AND eve.balance_out IS NOT NULL AND today.rate != eve.rate
GROUP BY ALL
