-- uses: extract_lines
SELECT line_no, in_good_file,
       CAST(fields['on_date'] AS date) AS on_date,
       CAST(fields['account_rk'] AS bigint) AS account_rk,
       CAST(fields['currency_rk'] AS bigint) AS currency_rk,
       CAST(fields['balance_out'] AS decimal(23, 8)) AS balance_out
FROM extract_lines
WHERE source_table = 'balance_extract'
