-- Both legs of every posting, with the account's version and the leg's effect on the balance.
-- uses: daily_accounts
SELECT *, coalesce(debit_sign * if(side = 'debit', amount, -amount), 0) AS effect,
       round(amount * coalesce(rate, 1.0), 8) AS amount_rub
FROM (
    SELECT oper_date AS on_date, 'debit' AS side, debet_account_rk AS account_rk,
           credit_account_rk AS other_account_rk, debet_amount AS amount
    FROM ft_posting_f
    UNION ALL
    SELECT oper_date, 'credit', credit_account_rk, debet_account_rk, credit_amount FROM ft_posting_f
)
LEFT JOIN daily_accounts USING (account_rk, on_date)
