SELECT DISTINCT o.*, m.oper_date AS reversal_date
FROM ft_posting_f o
JOIN ft_posting_f m
    ON m.debet_account_rk = o.credit_account_rk AND m.credit_account_rk = o.debet_account_rk
    AND m.debet_amount = o.credit_amount AND m.credit_amount = o.debet_amount
    AND m.oper_date - o.oper_date BETWEEN 1 AND 7
WHERE o.credit_account_rk != o.debet_account_rk AND o.credit_amount > 0 AND o.debet_amount > 0
