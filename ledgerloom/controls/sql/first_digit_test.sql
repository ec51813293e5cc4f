-- uses: valued_postings
SELECT debet_prefix AS prefix, digit,
       count(*) FILTER (regexp_extract(CAST(debet_amount AS varchar), '[1-9]') = digit) AS postings,
       postings / count(*) AS observed_share, log10(1 + 1 / digit) AS expected_share
FROM (SELECT *, unnest(range(1, 10)) AS digit FROM valued_postings WHERE debet_amount != 0)
GROUP BY prefix, digit
