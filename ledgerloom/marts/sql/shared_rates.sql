-- The legacy method's one rate per day.
-- uses: calendar_days
SELECT on_date, coalesce(reduced_cource, 1.0) AS rate
FROM calendar_days
LEFT JOIN md_exchange_rate_d ON on_date BETWEEN data_actual_date AND data_actual_end_date
QUALIFY row_number() OVER (PARTITION BY on_date ORDER BY currency_rk, data_actual_date) = 1
