SELECT fichier, ligne, recu_le, scrutin, poll_id, scenario_id, candidat, motif FROM (
  SELECT p.*,
         CASE WHEN p.candidat IS NULL THEN 'candidat_manquant'
              WHEN p.score IS NULL THEN 'score_illisible'
              WHEN r.raw_size IS NOT NULL AND trim(r.raw_size) <> ''
                   AND p.echantillon_exprimes IS NULL THEN 'echantillon_illisible'
              WHEN p.terrain_end IS NULL THEN 'date_manquante'
              WHEN p.scenario IS NULL THEN 'scenario_manquant'
              WHEN p.institut IS NULL THEN 'institut_manquant' END AS motif
  FROM current_first_round p
  JOIN (SELECT DISTINCT fichier, ligne, recu_le, echantillon_exprimes AS raw_size
        FROM first_round_polls) r
    ON p.fichier = r.fichier AND p.ligne = r.ligne AND p.recu_le = r.recu_le)
WHERE motif IS NOT NULL
