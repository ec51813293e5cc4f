-- uses: daily_turnover, posting_legs
WITH days AS (
    SELECT account_rk, on_date, CAST(date_trunc('month', on_date) AS date) AS month_start,
           bool_or(debit_sign IS NOT NULL) AS in_balance, count(*) AS legs
    FROM posting_legs
    GROUP BY ALL
), prefixes AS (
    SELECT account_rk, month_start, arg_max(left(account_number, 5), data_actual_date) AS prefix
    FROM (SELECT DISTINCT month_start FROM days)
    JOIN md_account_d ON greatest(data_actual_date, month_start)
        <= least(data_actual_end_date, last_day(month_start))
    GROUP BY ALL
), chart AS (
    SELECT DISTINCT month_start, CAST(ledger_account AS varchar) AS prefix, true AS is_known
    FROM (SELECT DISTINCT month_start FROM days)
    JOIN md_ledger_account_s
        ON greatest(start_date, month_start) <= least(end_date, last_day(month_start))
)
SELECT month_start,
       CASE WHEN prefix IS NULL THEN 'left_out' WHEN is_known THEN 'ledger_line'
            ELSE 'null_group' END AS destination,
       in_balance, count(DISTINCT account_rk) AS accounts, CAST(sum(legs) AS bigint) AS legs,
       coalesce(sum(debet_amount_rub), 0) AS debet_rub,
       coalesce(sum(credit_amount_rub), 0) AS credit_rub
FROM days
JOIN daily_turnover USING (account_rk, on_date)
LEFT JOIN prefixes USING (account_rk, month_start)
LEFT JOIN chart USING (month_start, prefix)
GROUP BY ALL
