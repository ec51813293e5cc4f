-- The balance mart for the quarter, with each day's version and net movement.
-- uses: daily_accounts, posting_legs
SELECT *, round(balance_out * rate, 8) AS balance_out_rub
FROM (
    SELECT a.*, movement,
           CAST(CASE WHEN debit_sign IS NOT NULL THEN
               coalesce(s.balance_out, 0)
               + sum(coalesce(movement, 0)) OVER (PARTITION BY a.account_rk ORDER BY a.on_date)
           END AS decimal(23, 8)) AS balance_out
    FROM daily_accounts a
    LEFT JOIN (SELECT account_rk, on_date, sum(effect) AS movement FROM posting_legs GROUP BY ALL) m
        ON m.account_rk = a.account_rk AND m.on_date = a.on_date
    LEFT JOIN ft_balance_f s ON s.account_rk = a.account_rk AND s.on_date = DATE '2017-12-31'
    WHERE a.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
)
