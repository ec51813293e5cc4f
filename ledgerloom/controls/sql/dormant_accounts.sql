-- uses: daily_accounts, posting_legs
SELECT a.account_rk, a.account_number, max(l.on_date) AS last_posting_date,
       DATE '2018-03-31' - last_posting_date AS idle_days
FROM daily_accounts a
LEFT JOIN posting_legs l ON l.account_rk = a.account_rk AND l.on_date <= a.on_date
WHERE a.on_date = DATE '2018-03-31' AND a.account_rk IN (
    SELECT account_rk FROM md_account_d WHERE data_actual_date <= DATE '2018-01-31')
GROUP BY a.account_rk, a.account_number
HAVING coalesce(last_posting_date < DATE '2018-01-31', true)
