-- The days of the quarter with its eve, and any other day with a posting.
SELECT CAST(unnest(generate_series(DATE '2017-12-31', DATE '2018-03-31', INTERVAL 1 DAY)) AS date)
    AS on_date
UNION
SELECT oper_date FROM ft_posting_f
