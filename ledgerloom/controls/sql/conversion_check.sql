-- Comparing the currencies in WHERE would let DuckDB pair all account days with each other first.
-- uses: valued_postings
SELECT CAST(date_trunc('month', oper_date) AS date) AS month_start,
       debet_currency_rk, credit_currency_rk, count(*) AS postings,
       count(*) FILTER (100 * abs(debet_amount_rub - credit_amount_rub) > debet_amount_rub)
           AS off_rate,
       sum(debet_amount_rub) AS debet_rub, sum(credit_amount_rub) AS credit_rub
FROM valued_postings
WHERE debet_amount > 0 AND credit_amount > 0
GROUP BY ALL
HAVING bool_or(debet_currency_rk != credit_currency_rk)
