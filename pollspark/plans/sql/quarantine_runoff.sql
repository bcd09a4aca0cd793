SELECT fichier, ligne, recu_le, scrutin, duel_id, candidat, motif FROM (
  SELECT *,
         CASE WHEN candidat IS NULL THEN 'candidat_manquant'
              WHEN score IS NULL THEN 'score_illisible'
              WHEN terrain_end IS NULL THEN 'date_manquante'
              WHEN duel IS NULL THEN 'duel_manquant'
              WHEN echantillon_exprimes IS NULL THEN 'base_manquante' END AS motif
  FROM current_runoff)
WHERE motif IS NOT NULL
