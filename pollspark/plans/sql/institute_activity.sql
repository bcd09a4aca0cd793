SELECT scrutin, institut, count(DISTINCT poll_id) AS vagues,
       count(DISTINCT scenario_id) AS scenarios, min(terrain_end) AS first_date,
       max(terrain_end) AS latest_date
FROM current_first_round
WHERE institut IS NOT NULL
GROUP BY scrutin, institut
