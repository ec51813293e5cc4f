-- uses: form101, form_lines
SELECT CASE grouping(chapter, section_number, ledger1_account, ledger_account)
           WHEN 0 THEN 'ledger_account' WHEN 1 THEN 'ledger1_account' WHEN 3 THEN 'section'
           WHEN 7 THEN 'chapter' ELSE 'total'
       END AS level,
       chapter, section_number, ledger1_account, ledger_account, characteristic,
       sum(balance_in_total) AS balance_in_total, sum(turn_deb_total) AS turn_deb_total,
       sum(turn_cre_total) AS turn_cre_total, sum(balance_out_total) AS balance_out_total
FROM form101
LEFT JOIN (SELECT DISTINCT to_date, ledger_account, section_number, ledger1_account FROM form_lines)
    USING (to_date, ledger_account)
GROUP BY characteristic, ROLLUP (chapter, section_number, ledger1_account, ledger_account)
