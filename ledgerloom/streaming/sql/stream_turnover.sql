-- uses: daily_turnover
SELECT * FROM daily_turnover
