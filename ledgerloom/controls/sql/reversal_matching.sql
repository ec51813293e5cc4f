WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY credit_account_rk, debet_account_rk, credit_amount, debet_amount
        ORDER BY oper_date) AS pair_no
    FROM ft_posting_f
    WHERE credit_account_rk != debet_account_rk AND credit_amount > 0 AND debet_amount > 0
)
SELECT o.*, m.oper_date AS reversal_date
FROM numbered o
JOIN numbered m
    ON m.debet_account_rk = o.credit_account_rk AND m.credit_account_rk = o.debet_account_rk
    AND m.debet_amount = o.credit_amount AND m.credit_amount = o.debet_amount
    AND m.pair_no = o.pair_no
WHERE (o.oper_date, o.debet_account_rk) < (m.oper_date, m.debet_account_rk)
