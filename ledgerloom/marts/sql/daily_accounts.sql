-- The version and rate in force per account and day. debit_sign is the effect of a debit.
-- uses: calendar_days, daily_rates
SELECT account_rk, on_date, account_number, left(account_number, 5) AS prefix, char_type,
       currency_rk, currency_code, reduced_cource,
       CAST(coalesce(reduced_cource, 1) AS decimal(14, 8)) AS rate,
       CASE char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END AS debit_sign
FROM (
    SELECT *
    FROM md_account_d
    JOIN calendar_days ON on_date BETWEEN data_actual_date AND data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY account_rk, on_date ORDER BY data_actual_date DESC) = 1
)
LEFT JOIN daily_rates USING (currency_rk, on_date)
