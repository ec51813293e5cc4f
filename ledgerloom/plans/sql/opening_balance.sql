-- uses: daily_rates
SELECT on_date, account_rk, balance_out,
       round(balance_out * coalesce(reduced_cource, 1.0), 8) AS balance_out_rub
FROM ft_balance_f
LEFT JOIN daily_rates USING (currency_rk, on_date)
WHERE on_date = DATE '2017-12-31'
