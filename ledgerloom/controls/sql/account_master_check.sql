WITH chart AS (
    SELECT CAST(ledger_account AS varchar) AS prefix,
           last(characteristic ORDER BY start_date) AS characteristic
    FROM md_ledger_account_s
    GROUP BY ALL
), checked AS (
    SELECT account_rk, data_actual_date,
           NOT regexp_full_match(account_number, '[0-9]{20}') AS number_format,
           a.char_type NOT IN ('А', 'П') AS char_type,
           prefix IS NULL AS no_ledger,
           characteristic != a.char_type AS type_mismatch,
           currency_rk NOT IN (SELECT currency_rk FROM md_currency_d) AS no_currency,
           (SELECT bool_and(c.currency_code != a.currency_code)
            FROM md_currency_d c WHERE c.currency_rk = a.currency_rk) AS code_mismatch
    FROM md_account_d a
    LEFT JOIN chart ON prefix = left(account_number, 5)
)
SELECT account_rk, data_actual_date, rule
FROM checked UNPIVOT (broken FOR rule IN (
    number_format, char_type, no_ledger, type_mismatch, no_currency, code_mismatch))
WHERE broken
