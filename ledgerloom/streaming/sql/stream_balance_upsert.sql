-- uses: good_balance_lines
SELECT * EXCLUDE (in_good_file)
FROM (FROM ft_balance_f UNION ALL BY NAME FROM good_balance_lines)
QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY line_no DESC NULLS LAST) = 1
