-- The good lines of the three extracts with their values, and whether their whole file is good.
-- uses: extract_fields
SELECT source_table, line_no, map(list(column_name), list(value)) AS fields,
       sum(count(rule)) OVER (PARTITION BY source_table, file_name) = 0 AS in_good_file
FROM extract_fields
GROUP BY source_table, line_no, file_name
QUALIFY count(rule) = 0
