SELECT d.scrutin, d.scenario, d.terrain_end AS date, d.candidat_normalise AS candidat,
       CASE WHEN count(score) = count(*) THEN sum(score * poids) / sum(poids) END AS score
FROM (SELECT DISTINCT scrutin, scenario, terrain_end, candidat_normalise FROM current_first_round
      WHERE institut IS NOT NULL AND scenario IS NOT NULL AND terrain_end IS NOT NULL
        AND candidat_normalise IS NOT NULL) d
JOIN current_first_round p
  ON p.scrutin = d.scrutin AND p.scenario = d.scenario AND p.candidat_normalise = d.candidat_normalise
     AND p.institut IS NOT NULL AND p.terrain_end BETWEEN d.terrain_end - 13 AND d.terrain_end
GROUP BY ALL
