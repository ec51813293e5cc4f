-- uses: good_posting_lines
SELECT line_no, received_on, g.* EXCLUDE (line_no, in_good_file),
       received_on - g.oper_date AS days_late
FROM good_posting_lines g
JOIN posting_extract USING (line_no)
