SELECT scrutin, scenario, sqrt(avg((score - forecast) ** 2)) AS ecart_type, count(*) AS comparaisons
FROM (SELECT p.scrutin, p.scenario, p.score, p.fichier, p.ligne, sum(e.score * e.poids) / sum(e.poids) AS forecast
      FROM mended_first_round p JOIN mended_first_round e
        ON e.scrutin = p.scrutin AND e.scenario = p.scenario AND e.candidat_normalise = p.candidat_normalise
           AND e.terrain_end < p.terrain_end AND e.institut IS NOT NULL AND e.score IS NOT NULL
      WHERE p.institut IS NOT NULL AND p.score IS NOT NULL
      GROUP BY ALL)
GROUP BY scrutin, scenario
