SELECT scrutin, scenario, terrain_end AS date, candidat_normalise AS candidat,
       CASE WHEN count(score) = count(*) THEN sum(score * poids) / sum(poids) END AS score
FROM current_first_round
WHERE institut IS NOT NULL AND scenario IS NOT NULL AND terrain_end IS NOT NULL
  AND candidat_normalise IS NOT NULL
GROUP BY scrutin, scenario, terrain_end, candidat_normalise
