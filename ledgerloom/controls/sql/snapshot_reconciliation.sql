-- uses: daily_balances
SELECT on_date, account_rk, s.balance_out AS reported, b.balance_out AS computed,
       reported - computed AS difference,
       CASE WHEN reported IS NULL THEN 'not_reported' WHEN computed IS NULL THEN 'not_computed'
            WHEN difference = 0 THEN 'match' ELSE 'differs' END AS status
FROM ft_balance_f s
LEFT JOIN daily_balances b USING (on_date, account_rk)
WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
