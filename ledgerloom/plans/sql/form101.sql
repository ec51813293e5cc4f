-- uses: forms
SELECT * FROM forms WHERE from_date = DATE '2018-01-01'
