-- uses: posting_legs
SELECT CAST(date_trunc('month', on_date) AS date) AS month_start, prefix, char_type,
       sum(if(is_rouble, debit, 0)) AS turn_deb_rub,
       sum(if(NOT is_rouble, debit, 0)) AS turn_deb_val,
       sum(debit) AS turn_deb_total,
       sum(if(is_rouble, credit, 0)) AS turn_cre_rub,
       sum(if(NOT is_rouble, credit, 0)) AS turn_cre_val,
       sum(credit) AS turn_cre_total
FROM (
    SELECT *, currency_code IN ('810', '643') AS is_rouble,
           if(side = 'debit', coalesce(amount_rub, 0), 0) AS debit,
           if(side = 'credit', coalesce(amount_rub, 0), 0) AS credit
    FROM posting_legs
)
GROUP BY ALL
