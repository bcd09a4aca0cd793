SELECT max(scrutin) AS scrutin, max(poll_id) AS poll_id, scenario_id,
       sum(n) AS lignes, sum(missing) AS scores_manquants, sum(total) AS somme_scores,
       count(*) FILTER (WHERE candidat_normalise IS NOT NULL AND n > 1) AS candidats_repetes
FROM (SELECT scenario_id, candidat_normalise, max(scrutin) AS scrutin, max(poll_id) AS poll_id,
             count(*) AS n, count(*) FILTER (WHERE score IS NULL) AS missing, sum(score) AS total
      FROM current_first_round GROUP BY scenario_id, candidat_normalise)
GROUP BY scenario_id
