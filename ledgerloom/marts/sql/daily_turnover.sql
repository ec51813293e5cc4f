-- The turnover mart for all days.
-- uses: posting_legs
SELECT on_date, account_rk,
       credit AS credit_amount, round(credit * rate, 8) AS credit_amount_rub,
       debit AS debet_amount, round(debit * rate, 8) AS debet_amount_rub
FROM (
    SELECT on_date, account_rk, coalesce(any_value(rate), 1.0) AS rate,
           CAST(sum(amount) FILTER (side = 'credit') AS decimal(23, 8)) AS credit,
           CAST(sum(amount) FILTER (side = 'debit') AS decimal(23, 8)) AS debit
    FROM posting_legs
    GROUP BY on_date, account_rk
)
