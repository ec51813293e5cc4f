-- The rate version in force per currency and day.
-- uses: calendar_days
SELECT currency_rk, on_date, reduced_cource
FROM md_exchange_rate_d
JOIN calendar_days ON on_date BETWEEN data_actual_date AND coalesce(data_actual_end_date, on_date)
QUALIFY row_number() OVER (PARTITION BY currency_rk, on_date ORDER BY data_actual_date DESC) = 1
