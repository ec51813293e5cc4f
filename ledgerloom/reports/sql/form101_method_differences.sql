-- uses: form101, form101_as_written
SELECT coalesce(c.chapter, w.chapter) AS chapter,
       coalesce(c.ledger_account, w.ledger_account) AS ledger_account,
       coalesce(c.characteristic, w.characteristic) AS characteristic,
       CASE WHEN w.from_date IS NULL THEN 'corrected_only'
            WHEN c.from_date IS NULL THEN 'as_written_only' ELSE 'both' END AS presence,
       coalesce(w.balance_in_total, 0) - coalesce(c.balance_in_total, 0) AS balance_in_diff,
       coalesce(w.turn_deb_total, 0) - coalesce(c.turn_deb_total, 0) AS turn_deb_diff,
       coalesce(w.turn_cre_total, 0) - coalesce(c.turn_cre_total, 0) AS turn_cre_diff,
       coalesce(w.balance_out_total, 0) - coalesce(c.balance_out_total, 0) AS balance_out_diff
FROM form101 c
FULL JOIN form101_as_written w
    ON w.chapter IS NOT DISTINCT FROM c.chapter
    AND w.ledger_account IS NOT DISTINCT FROM c.ledger_account
    AND w.characteristic = c.characteristic
