SELECT institut, CAST(row_number() OVER (ORDER BY institut) AS INTEGER) AS position
FROM (SELECT DISTINCT institut FROM current_first_round WHERE institut IS NOT NULL)
