-- uses: daily_accounts
WITH currencies AS (
    SELECT DISTINCT ON (currency_rk) currency_rk, code_iso_char
    FROM md_currency_d
    WHERE DATE '2018-01-31' BETWEEN data_actual_date AND coalesce(data_actual_end_date, 'infinity')
    ORDER BY data_actual_date DESC
), chart AS (
    SELECT DISTINCT ON (ledger_account)
           CAST(ledger_account AS varchar) AS ledger_account, chapter, ledger_account_name
    FROM md_ledger_account_s
    WHERE DATE '2018-01-31' BETWEEN start_date AND coalesce(end_date, 'infinity')
    ORDER BY start_date DESC
)
SELECT account_rk, account_number, char_type, currency_code,
       currency_code IN ('810', '643') AS is_rouble, code_iso_char, rate, chart.*
FROM daily_accounts
LEFT JOIN currencies USING (currency_rk)
LEFT JOIN chart ON ledger_account = prefix
WHERE on_date = DATE '2018-01-31'
