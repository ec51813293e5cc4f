-- Every posting with both accounts' versions and rouble amounts.
-- uses: daily_accounts
SELECT p.*, d.account_number AS debet_account_number, c.account_number AS credit_account_number,
       d.prefix AS debet_prefix, c.prefix AS credit_prefix,
       d.currency_rk AS debet_currency_rk, c.currency_rk AS credit_currency_rk,
       coalesce(d.rate, 1.0) AS debet_rate,
       round(debet_amount * coalesce(d.rate, 1.0), 8) AS debet_amount_rub,
       round(credit_amount * coalesce(c.rate, 1.0), 8) AS credit_amount_rub
FROM ft_posting_f p
LEFT JOIN daily_accounts d ON d.account_rk = debet_account_rk AND d.on_date = oper_date
LEFT JOIN daily_accounts c ON c.account_rk = credit_account_rk AND c.on_date = oper_date
