-- uses: form_lines, daily_balances
SELECT n.from_date, o.chapter AS old_chapter, o.ledger_account AS old_ledger_account,
       o.characteristic AS old_characteristic, n.chapter AS new_chapter,
       n.ledger_account AS new_ledger_account, n.characteristic AS new_characteristic,
       count(*) AS accounts, coalesce(sum(balance_out_rub), 0) AS moved_rub
FROM form_lines o
JOIN form_lines n ON n.account_rk = o.account_rk AND n.from_date = o.to_date + 1
LEFT JOIN daily_balances b ON b.account_rk = o.account_rk AND b.on_date = o.to_date
WHERE o.chapter IS DISTINCT FROM n.chapter
   OR o.ledger_account IS DISTINCT FROM n.ledger_account
   OR o.characteristic != n.characteristic
GROUP BY ALL
