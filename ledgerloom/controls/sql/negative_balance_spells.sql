-- uses: daily_balances
SELECT account_rk, min(on_date) AS first_date, max(on_date) AS last_date, count(*) AS days,
       min(balance_out) AS lowest_balance,
       first(on_date ORDER BY balance_out, on_date) AS lowest_on,
       last_date = DATE '2018-03-31' AS ongoing
FROM (
    SELECT *, on_date - CAST(
        row_number() OVER (PARTITION BY account_rk ORDER BY on_date) AS int) AS run
    FROM daily_balances
    WHERE balance_out < 0
)
GROUP BY account_rk, run
