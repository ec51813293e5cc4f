-- uses: daily_balances
SELECT on_date, currency_rk,
       sum(if(debit_sign = 1, balance_out, 0)) AS assets,
       sum(if(debit_sign = -1, balance_out, 0)) AS liabilities,
       assets - liabilities AS net, round(net * rate, 8) AS net_rub
FROM daily_balances
WHERE balance_out IS NOT NULL
GROUP BY on_date, currency_rk, rate
