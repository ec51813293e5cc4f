WITH versions (source_table, entity_key, start_date, end_date) AS (
    SELECT 'md_account_d', account_rk, data_actual_date, data_actual_end_date FROM md_account_d
    UNION ALL
    SELECT 'md_currency_d', currency_rk, data_actual_date, data_actual_end_date FROM md_currency_d
    UNION ALL
    SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, data_actual_end_date
    FROM md_exchange_rate_d
    UNION ALL
    SELECT 'md_ledger_account_s', ledger_account, start_date, end_date FROM md_ledger_account_s
), compared AS (
    SELECT *, (
        SELECT max(coalesce(e.end_date, DATE '9999-12-31'))
        FROM versions e
        WHERE e.source_table = v.source_table AND e.entity_key = v.entity_key
          AND e.start_date < v.start_date AND coalesce(e.end_date >= e.start_date, true)
    ) AS covered_until
    FROM versions v
)
SELECT * EXCLUDE (covered_until),
       CASE WHEN end_date < start_date THEN 'reversed'
            WHEN start_date <= covered_until THEN 'overlap'
            WHEN start_date > covered_until + 1 THEN 'gap' END AS problem,
       if(problem = 'gap', start_date - covered_until - 1, NULL) AS gap_days
FROM compared
WHERE problem IS NOT NULL
