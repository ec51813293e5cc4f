-- uses: daily_balances, good_posting_lines
WITH late AS (
    SELECT on_date, account_rk, sum(net_debit) AS net_debit
    FROM (
        SELECT oper_date AS on_date, debet_account_rk AS account_rk, debet_amount AS net_debit
        FROM good_posting_lines
        UNION ALL
        SELECT oper_date, credit_account_rk, -credit_amount FROM good_posting_lines
    )
    GROUP BY ALL
), restated AS (
    SELECT on_date, account_rk, rate, balance_out AS balance_before,
           CAST(balance_out
                + sum(debit_sign * net_debit) OVER (PARTITION BY account_rk ORDER BY on_date)
                AS decimal(23, 8)) AS balance_after
    FROM daily_balances
    LEFT JOIN late USING (on_date, account_rk)
)
SELECT * EXCLUDE (rate), round(balance_after * rate, 8) AS balance_after_rub
FROM restated
WHERE balance_after != balance_before
