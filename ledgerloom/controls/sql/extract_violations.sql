-- uses: extract_fields
SELECT source_table, line_no, column_name, file_name, raw_value, rule
FROM extract_fields
WHERE rule IS NOT NULL
