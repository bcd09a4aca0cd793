SELECT scrutin, scenario, candidat_normalise AS candidat,
       CASE WHEN count(score) = count(*) THEN sum(score * poids) / sum(poids) END AS score,
       count(DISTINCT scenario_id) AS mesures, max(score) AS peak, count(*) AS points,
       max(terrain_end) AS latest_date
FROM current_first_round
WHERE institut IS NOT NULL AND scenario IS NOT NULL AND candidat_normalise IS NOT NULL
GROUP BY scrutin, scenario, candidat_normalise
