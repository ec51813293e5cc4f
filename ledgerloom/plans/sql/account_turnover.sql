-- uses: daily_turnover
SELECT * FROM daily_turnover WHERE on_date = DATE '2018-01-31'
