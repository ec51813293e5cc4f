-- uses: calendar_days
SELECT c.currency_rk, on_date, coalesce(reduced_cource, 1.0) AS rate, data_actual_date AS rate_date,
       count(data_actual_date) OVER (PARTITION BY c.currency_rk, on_date) AS versions,
       reduced_cource IS NULL AS is_default
FROM (SELECT currency_rk FROM md_currency_d UNION SELECT currency_rk FROM md_exchange_rate_d) c
JOIN calendar_days ON on_date BETWEEN DATE '2017-12-31' AND DATE '2018-03-31'
LEFT JOIN md_exchange_rate_d r
    ON r.currency_rk = c.currency_rk
    AND on_date BETWEEN data_actual_date AND coalesce(data_actual_end_date, on_date)
QUALIFY row_number() OVER (PARTITION BY c.currency_rk, on_date ORDER BY data_actual_date DESC) = 1
