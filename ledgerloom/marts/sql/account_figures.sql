-- The four rouble figures of each account in form_lines.
-- uses: form_lines, opening_balance, daily_balances, daily_turnover
WITH balances AS (
    SELECT on_date, account_rk, balance_out_rub FROM opening_balance
    UNION ALL
    SELECT on_date, account_rk, balance_out_rub FROM daily_balances
)
SELECT l.*, coalesce(any_value(o.balance_out_rub), 0) AS balance_in,
       coalesce(sum(t.debet_amount_rub), 0) AS turn_deb,
       coalesce(sum(t.credit_amount_rub), 0) AS turn_cre,
       coalesce(any_value(c.balance_out_rub), 0) AS balance_out
FROM form_lines l
LEFT JOIN balances o ON o.account_rk = l.account_rk AND o.on_date = from_date - 1
LEFT JOIN balances c ON c.account_rk = l.account_rk AND c.on_date = to_date
LEFT JOIN daily_turnover t
    ON t.account_rk = l.account_rk AND t.on_date BETWEEN from_date AND to_date
GROUP BY ALL
