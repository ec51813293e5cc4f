-- uses: extract_lines
SELECT line_no, in_good_file,
       CAST(fields['oper_date'] AS date) AS oper_date,
       CAST(fields['credit_account_rk'] AS bigint) AS credit_account_rk,
       CAST(fields['debet_account_rk'] AS bigint) AS debet_account_rk,
       CAST(fields['credit_amount'] AS decimal(23, 8)) AS credit_amount,
       CAST(fields['debet_amount'] AS decimal(23, 8)) AS debet_amount
FROM extract_lines
WHERE source_table = 'posting_extract'
