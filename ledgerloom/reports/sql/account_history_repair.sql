WITH boundaries AS (
    SELECT account_rk, data_actual_date AS valid_from FROM md_account_d
    UNION
    SELECT account_rk, data_actual_end_date + 1 FROM md_account_d
), states AS (
    SELECT b.account_rk, valid_from,
           arg_max(struct_pack(account_number, char_type, currency_rk, currency_code),
                   data_actual_date) AS state
    FROM boundaries b
    LEFT JOIN md_account_d a
        ON a.account_rk = b.account_rk
        AND valid_from BETWEEN data_actual_date AND data_actual_end_date
    GROUP BY ALL
), changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_rk ORDER BY valid_from)
)
SELECT account_rk, valid_from,
       lead(valid_from) OVER (PARTITION BY account_rk ORDER BY valid_from) - 1 AS valid_to, state.*
FROM changes
QUALIFY state IS NOT NULL
