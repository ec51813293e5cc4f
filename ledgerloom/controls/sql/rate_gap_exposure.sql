-- uses: posting_legs
SELECT e.*, reduced_cource AS last_rate, data_actual_date AS last_rate_date,
       round(amount * reduced_cource, 8) AS amount_at_last_rate
FROM (
    SELECT currency_rk, on_date, count(*) AS legs, coalesce(sum(amount), 0) AS amount
    FROM posting_legs
    WHERE currency_code NOT IN ('810', '643') AND reduced_cource IS NULL
    GROUP BY ALL
) e
ASOF LEFT JOIN (FROM md_exchange_rate_d WHERE reduced_cource IS NOT NULL) r
    ON r.currency_rk = e.currency_rk AND on_date >= data_actual_date
