-- uses: valued_postings
WITH large AS (
    SELECT debet_account_rk AS src, credit_account_rk AS dst, oper_date AS day
    FROM valued_postings
    WHERE debet_amount * debet_rate >= 1000000 AND src != dst
)
SELECT x.src AS account_a, y.src AS account_b, z.src AS account_c,
       min(least(x.day, y.day, z.day)) AS first_date
FROM large x
JOIN large y ON y.src = x.dst
JOIN large z ON z.src = y.dst AND z.dst = x.src
WHERE x.src < least(y.src, z.src)
  AND greatest(x.day, y.day, z.day) - least(x.day, y.day, z.day) <= 7
GROUP BY ALL
