-- uses: turnover_backfill, shared_rates
SELECT on_date, account_rk, balance_out, round(balance_out * rate, 8) AS balance_out_rub
FROM (
    SELECT t.on_date, t.account_rk,
           CAST(coalesce(s.balance_out, 0)
                + CASE char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END
                * (coalesce(debet_amount, 0) - coalesce(credit_amount, 0)) AS decimal(23, 8))
               AS balance_out
    FROM turnover_backfill t
    JOIN md_account_d a
        ON a.account_rk = t.account_rk
        AND t.on_date BETWEEN data_actual_date AND data_actual_end_date
    LEFT JOIN ft_balance_f s ON s.account_rk = t.account_rk AND s.on_date = t.on_date - 1
)
JOIN shared_rates USING (on_date)
