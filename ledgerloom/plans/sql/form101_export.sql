-- uses: form101_quarter
SELECT row_number() OVER (
           ORDER BY from_date, ledger_account NULLS LAST, chapter NULLS LAST, characteristic
       ) AS line_no, *
FROM form101_quarter
