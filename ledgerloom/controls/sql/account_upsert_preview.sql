-- uses: good_account_lines
WITH compared AS (
    SELECT data_actual_date, account_rk, line_no, o.char_type IS NULL AS is_new,
           count(*) OVER same_key AS lines,
           concat_ws(',',
               if(n.data_actual_end_date != o.data_actual_end_date, 'data_actual_end_date', NULL),
               if(n.account_number != o.account_number, 'account_number', NULL),
               if(n.char_type != o.char_type, 'char_type', NULL),
               if(n.currency_rk != o.currency_rk, 'currency_rk', NULL),
               if(n.currency_code != o.currency_code, 'currency_code', NULL)) AS changed
    FROM good_account_lines n
    LEFT JOIN md_account_d o USING (data_actual_date, account_rk)
    WHERE in_good_file
    WINDOW same_key AS (PARTITION BY data_actual_date, account_rk)
    QUALIFY line_no = max(line_no) OVER same_key
)
SELECT data_actual_date, account_rk, lines, line_no,
       CASE WHEN is_new THEN 'insert' WHEN changed = '' THEN 'unchanged' ELSE 'update' END AS action,
       nullif(changed, '') AS changed_columns
FROM compared
