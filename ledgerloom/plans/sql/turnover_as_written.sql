-- uses: turnover_backfill, shared_rates
SELECT on_date, account_rk, credit_amount, round(credit_amount * rate, 8) AS credit_amount_rub,
       debet_amount, round(debet_amount * rate, 8) AS debet_amount_rub
FROM turnover_backfill
JOIN shared_rates USING (on_date)
