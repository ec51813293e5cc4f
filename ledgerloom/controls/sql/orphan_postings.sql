-- uses: posting_legs
WITH lifetimes AS (
    SELECT account_rk, min(data_actual_date) AS opened, max(data_actual_end_date) AS closed
    FROM md_account_d
    WHERE data_actual_date <= data_actual_end_date
    GROUP BY ALL
)
SELECT account_rk,
       CASE WHEN opened IS NULL THEN 'unknown' WHEN on_date < opened THEN 'before_opening'
            WHEN on_date > closed THEN 'after_closing' ELSE 'gap' END AS reason,
       count(*) AS legs, min(on_date) AS first_date, max(on_date) AS last_date,
       coalesce(sum(amount) FILTER (side = 'debit'), 0) AS debet_amount,
       coalesce(sum(amount) FILTER (side = 'credit'), 0) AS credit_amount
FROM posting_legs
LEFT JOIN lifetimes USING (account_rk)
WHERE account_number IS NULL
GROUP BY ALL
