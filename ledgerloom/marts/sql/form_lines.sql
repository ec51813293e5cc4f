-- Each account's line of the form in the quarter's months and in two other periods.
WITH periods (from_date, to_date) AS (
    VALUES (DATE '2018-01-01', DATE '2018-01-31'), (DATE '2018-02-01', DATE '2018-02-28'),
           (DATE '2018-03-01', DATE '2018-03-31'), (DATE '2018-02-28', DATE '2018-03-29'),
           (DATE '2018-02-28', DATE '2018-03-30')
), accounts AS (
    SELECT *, left(account_number, 5) AS prefix
    FROM periods
    JOIN md_account_d
        ON greatest(data_actual_date, from_date) <= least(data_actual_end_date, to_date)
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY to_date, account_rk)
), chart AS (
    SELECT *, CAST(ledger_account AS varchar) AS prefix
    FROM periods
    JOIN md_ledger_account_s ON greatest(start_date, from_date) <= least(end_date, to_date)
    QUALIFY start_date = max(start_date) OVER (PARTITION BY to_date, ledger_account)
)
SELECT from_date, to_date, account_rk, chapter, section_number, ledger1_account,
       chart.prefix AS ledger_account, char_type AS characteristic,
       currency_code IN ('810', '643') AS is_rouble
FROM accounts
LEFT JOIN chart USING (from_date, to_date, prefix)
