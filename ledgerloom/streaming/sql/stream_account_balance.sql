-- uses: posting_legs
SELECT account_rk, coalesce(balance_out, 0) + coalesce(effect, 0) AS balance_out,
       coalesce(legs, 0) AS legs, last_oper_date
FROM (FROM ft_balance_f WHERE on_date = DATE '2017-12-31')
FULL JOIN (
    SELECT account_rk, sum(effect) AS effect, count(*) AS legs, max(on_date) AS last_oper_date
    FROM posting_legs
    WHERE on_date >= DATE '2018-01-01'
    GROUP BY ALL
) USING (account_rk)
