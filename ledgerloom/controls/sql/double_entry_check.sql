-- uses: valued_postings
SELECT oper_date, count(*) AS postings,
       count(*) FILTER (debet_amount IS NULL OR credit_amount IS NULL) AS incomplete,
       count(*) FILTER (debet_amount != credit_amount AND debet_currency_rk = credit_currency_rk)
           AS unequal,
       coalesce(sum(debet_amount_rub), 0) AS debet_rub,
       coalesce(sum(credit_amount_rub), 0) AS credit_rub,
       debet_rub - credit_rub AS difference_rub
FROM valued_postings
GROUP BY oper_date
