-- uses: snapshot_reconciliation
WITH compared AS (
    FROM snapshot_reconciliation WHERE status IN ('match', 'differs')
)
SELECT later.account_rk, coalesce(earlier.on_date, DATE '2017-12-31') AS after_date, later.on_date,
       later.difference - coalesce(earlier.difference, 0) AS unexplained
FROM compared later
ASOF LEFT JOIN compared earlier
    ON later.account_rk = earlier.account_rk AND later.on_date > earlier.on_date
WHERE unexplained != 0
