SELECT t.scrutin, t.scenario, t.date, t.candidat, t.score FROM (
  SELECT scrutin, scenario, terrain_end AS date, candidat_normalise AS candidat,
         CASE WHEN count(score) = count(*) THEN sum(score * poids) / sum(poids) END AS score
  FROM current_first_round
  WHERE institut IS NOT NULL AND scenario IS NOT NULL AND terrain_end IS NOT NULL
    AND candidat_normalise IS NOT NULL
  GROUP BY scrutin, scenario, terrain_end, candidat_normalise) t
JOIN (
  SELECT scrutin, scenario, candidat FROM (
    SELECT scrutin, scenario, candidat,
           row_number() OVER (PARTITION BY scrutin, scenario ORDER BY peak DESC, candidat) AS position
    FROM (SELECT scrutin, scenario, candidat_normalise AS candidat, max(score) AS peak
          FROM current_first_round
          WHERE institut IS NOT NULL AND scenario IS NOT NULL AND candidat_normalise IS NOT NULL
          GROUP BY scrutin, scenario, candidat_normalise)
    WHERE peak IS NOT NULL)
  WHERE position <= 4) k
ON t.scrutin = k.scrutin AND t.scenario = k.scenario AND t.candidat = k.candidat
