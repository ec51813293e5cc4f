-- uses: daily_balances
WITH increases AS (
    SELECT account_rk, on_date AS arose_on, movement AS increase FROM daily_balances
    UNION ALL
    SELECT account_rk, on_date, balance_out FROM ft_balance_f WHERE on_date = DATE '2017-12-31'
)
SELECT account_rk, arose_on, increase,
       least(increase, balance_out + increase
             - sum(increase) OVER (PARTITION BY account_rk ORDER BY arose_on DESC)) AS open_amount,
       on_date - arose_on AS age_days
FROM increases
JOIN daily_balances USING (account_rk)
WHERE on_date = DATE '2018-03-31' AND balance_out > 0 AND increase > 0
QUALIFY open_amount > 0
