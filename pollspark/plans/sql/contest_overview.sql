SELECT scrutin, count(DISTINCT poll_id) AS vagues, count(DISTINCT scenario) AS scenarios,
       count(DISTINCT institut) AS instituts, count(DISTINCT candidat_normalise) AS candidats,
       count(*) AS lignes, min(terrain_end) AS first_date, max(terrain_end) AS latest_date
FROM current_first_round
GROUP BY scrutin
