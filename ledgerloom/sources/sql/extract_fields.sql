-- Every field of the three extracts, with its value as text and the rule that it breaks, if any.
WITH delivered AS (
    SELECT 'posting_extract' AS source_table, '\d\d?-\d\d?-\d{4}' AS layout, line_no, file_name,
           column_name, raw_value
    FROM posting_extract UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount))
    UNION ALL
    SELECT 'balance_extract', '\d\d?\.\d\d?\.\d{4}', line_no, file_name, column_name, raw_value
    FROM balance_extract UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        on_date, account_rk, currency_rk, balance_out))
    UNION ALL
    SELECT 'account_extract', '\d{4}-\d\d?-\d\d?', line_no, file_name, column_name, raw_value
    FROM account_extract UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        data_actual_date, data_actual_end_date, account_rk, account_number, char_type,
        currency_rk, currency_code))
), present AS (
    SELECT *, if(raw_value IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN',
                               '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND',
                               '1.#QNAN', '-1.#QNAN'), NULL, raw_value) AS given
    FROM delivered
), parsed AS (
    SELECT *, CASE
        WHEN column_name LIKE '%date' THEN
            if(regexp_full_match(given, layout),
               strftime(try_strptime(given, ['%d-%m-%Y', '%d.%m.%Y', '%Y-%m-%d']), '%Y-%m-%d'), NULL)
        WHEN column_name LIKE '%rk' THEN
            if(regexp_full_match(given, ' *[+-]?\d+ *'),
               CAST(try_cast(given AS bigint) AS varchar), NULL)
        WHEN column_name LIKE '%amount' OR column_name = 'balance_out' THEN
            if(regexp_full_match(given, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
               CAST(try_cast(given AS decimal(23, 8)) AS varchar), NULL)
        WHEN column_name != 'currency_code' THEN given
        WHEN regexp_full_match(given, '[\d.-]*\d[\d.-]*') THEN
            printf('%03d', try_cast(trunc(try_cast(given AS double)) AS hugeint))
        ELSE left(given, 3)
    END AS value
    FROM present
)
SELECT source_table, line_no, file_name, column_name, raw_value, value, CASE
    WHEN value IS NULL AND given IS NOT NULL AND column_name NOT LIKE '%date' THEN 'unreadable'
    WHEN length(value) > CASE column_name
        WHEN 'account_number' THEN 20 WHEN 'char_type' THEN 1 WHEN 'currency_code' THEN 3
    END THEN 'too_long'
    WHEN value IS NULL AND (source_table = 'account_extract' OR column_name LIKE '%date'
                            OR column_name LIKE '%account_rk') THEN 'required'
END AS rule
FROM parsed
