-- uses: forms
SELECT * FROM forms WHERE day(from_date) = 1
