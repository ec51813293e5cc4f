-- uses: daily_balances
SELECT account_rk, min(on_date) AS valid_from, max(on_date) AS valid_to, balance_out
FROM (
    SELECT *, on_date - CAST(
        row_number() OVER (PARTITION BY account_rk, balance_out ORDER BY on_date) AS int) AS run
    FROM daily_balances
)
GROUP BY account_rk, balance_out, run
