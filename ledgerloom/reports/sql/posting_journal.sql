-- uses: valued_postings
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       credit_account_number, debet_account_number, credit_amount_rub, debet_amount_rub
FROM valued_postings
