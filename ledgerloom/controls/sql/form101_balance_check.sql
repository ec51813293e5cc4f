-- uses: account_figures
SELECT from_date, to_date, chapter, ledger_account, characteristic, count(*) AS accounts,
       count(*) FILTER (residual != 0) AS accounts_with_residual,
       sum(if(is_rouble, residual, 0)) AS residual_rub,
       sum(if(is_rouble, 0, residual)) AS residual_val,
       sum(residual) AS residual_total
FROM (
    SELECT *, balance_out - balance_in
              - if(characteristic = 'А', turn_deb - turn_cre, turn_cre - turn_deb) AS residual
    FROM account_figures
    WHERE day(from_date) = 1 AND characteristic IN ('А', 'П')
)
GROUP BY ALL
