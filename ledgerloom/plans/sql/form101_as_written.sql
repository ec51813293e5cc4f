-- Opening and turnover rows are really multiplied; only the closing rows are counted and summed.
-- uses: opening_balance_as_written, turnover_as_written, balance_as_written
WITH closing AS (
    SELECT greatest(count(*), 1) AS row_count, coalesce(sum(balance_out_rub), 0) AS roubles
    FROM balance_as_written
    WHERE on_date = DATE '2018-01-31'
), figures AS (
    SELECT chapter, CAST(l.ledger_account AS varchar) AS ledger_account, char_type,
           currency_code IN ('810', '643') AS is_rouble,
           coalesce(closing.row_count, 1) AS copies,
           coalesce(o.balance_out_rub, 0) * copies AS balance_in,
           coalesce(t.debet_amount_rub, 0) * copies AS turn_deb,
           coalesce(t.credit_amount_rub, 0) * copies AS turn_cre,
           coalesce(closing.roubles, 0) AS balance_out
    FROM md_account_d a
    LEFT JOIN md_ledger_account_s l ON CAST(l.ledger_account AS varchar) = left(account_number, 5)
    LEFT JOIN opening_balance_as_written o ON o.account_rk = a.account_rk
    LEFT JOIN turnover_as_written t ON t.account_rk = a.account_rk
    LEFT JOIN closing ON o.account_rk IS NOT NULL
)
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date,
       chapter, ledger_account, char_type AS characteristic,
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
FROM figures
GROUP BY ALL
