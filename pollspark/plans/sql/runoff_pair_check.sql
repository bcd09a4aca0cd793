SELECT scrutin, duel_id, lignes, somme, motif FROM (
  SELECT max(scrutin) AS scrutin, duel_id, count(*) AS lignes, sum(score) AS somme,
         CASE WHEN count(*) = 1 THEN 'ligne_manquante'
              WHEN count(*) > 2 THEN 'lignes_en_trop'
              WHEN count(score) < count(*) THEN 'score_illisible'
              WHEN sum(score) <> 100 THEN 'somme_differente' END AS motif
  FROM current_runoff GROUP BY duel_id)
WHERE motif IS NOT NULL
