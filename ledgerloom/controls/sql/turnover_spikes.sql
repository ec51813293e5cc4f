WITH active AS (
    SELECT debet_account_rk AS account_rk, oper_date AS on_date, sum(debet_amount) AS amount
    FROM ft_posting_f
    GROUP BY ALL
    HAVING amount > 0
)
SELECT d.account_rk, d.on_date, d.amount AS debet_amount, count(*) AS history_days,
       sum(h.amount) AS history_amount
FROM active d
JOIN active h ON h.account_rk = d.account_rk AND d.on_date - h.on_date BETWEEN 1 AND 30
GROUP BY d.account_rk, d.on_date, d.amount
HAVING history_days >= 5 AND d.amount * history_days > 10 * history_amount
