SELECT scrutin, scenario, candidat, institut, points, score_institut,
       sum(sw) OVER (PARTITION BY scrutin, scenario, candidat)
         / sum(w) OVER (PARTITION BY scrutin, scenario, candidat) AS score_ensemble,
       score_institut - sum(sw) OVER (PARTITION BY scrutin, scenario, candidat)
         / sum(w) OVER (PARTITION BY scrutin, scenario, candidat) AS ecart
FROM (SELECT scrutin, scenario, candidat_normalise AS candidat, institut,
             count(*) AS points, sum(score * poids) AS sw, sum(poids) AS w,
             sum(score * poids) / sum(poids) AS score_institut
      FROM current_first_round
      WHERE institut IS NOT NULL AND scenario IS NOT NULL AND candidat_normalise IS NOT NULL
        AND score IS NOT NULL
      GROUP BY scrutin, scenario, candidat_normalise, institut)
