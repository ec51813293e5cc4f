-- uses: extract_lines
SELECT line_no, in_good_file,
       CAST(fields['data_actual_date'] AS date) AS data_actual_date,
       CAST(fields['data_actual_end_date'] AS date) AS data_actual_end_date,
       CAST(fields['account_rk'] AS bigint) AS account_rk,
       fields['account_number'] AS account_number,
       fields['char_type'] AS char_type,
       CAST(fields['currency_rk'] AS bigint) AS currency_rk,
       fields['currency_code'] AS currency_code
FROM extract_lines
WHERE source_table = 'account_extract'
