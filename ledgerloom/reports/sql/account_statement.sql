-- uses: posting_legs
SELECT l.account_rk, row_number() OVER entries AS entry_no, l.on_date AS oper_date, side,
       other_account_rk, amount,
       coalesce(s.balance_out, 0) + sum(effect) OVER entries AS balance_after
FROM posting_legs l
LEFT JOIN ft_balance_f s ON s.account_rk = l.account_rk AND s.on_date = DATE '2017-12-31'
WHERE l.on_date >= DATE '2018-01-01'
WINDOW entries AS (
    PARTITION BY l.account_rk
    ORDER BY l.on_date, side DESC, other_account_rk, amount NULLS LAST
    ROWS UNBOUNDED PRECEDING
)
