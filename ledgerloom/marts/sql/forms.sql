-- Form 101 for the periods of form_lines.
-- uses: account_figures
SELECT from_date, to_date, chapter, ledger_account, characteristic,
       sum(if(is_rouble, balance_in, 0)) AS balance_in_rub,
       sum(if(is_rouble, 0, balance_in)) AS balance_in_val,
       sum(balance_in) AS balance_in_total,
       sum(if(is_rouble, turn_deb, 0)) AS turn_deb_rub,
       sum(if(is_rouble, 0, turn_deb)) AS turn_deb_val,
       sum(turn_deb) AS turn_deb_total,
       sum(if(is_rouble, turn_cre, 0)) AS turn_cre_rub,
       sum(if(is_rouble, 0, turn_cre)) AS turn_cre_val,
       sum(turn_cre) AS turn_cre_total,
       sum(if(is_rouble, balance_out, 0)) AS balance_out_rub,
       sum(if(is_rouble, 0, balance_out)) AS balance_out_val,
       sum(balance_out) AS balance_out_total
FROM account_figures
GROUP BY ALL
