-- uses: daily_balances, daily_turnover
SELECT on_date, prefix, char_type, count(*) AS accounts,
       coalesce(sum(debet_amount_rub), 0) AS turn_deb_rub,
       coalesce(sum(credit_amount_rub), 0) AS turn_cre_rub,
       coalesce(sum(balance_out_rub), 0) AS balance_out_rub
FROM daily_balances
LEFT JOIN daily_turnover USING (account_rk, on_date)
GROUP BY ALL
