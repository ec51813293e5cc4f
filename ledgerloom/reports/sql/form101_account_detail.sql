-- uses: account_figures
SELECT from_date, to_date, account_rk, chapter, ledger_account, characteristic, is_rouble,
       balance_in, turn_deb, turn_cre, balance_out
FROM account_figures
WHERE from_date = DATE '2018-01-01'
