SELECT coalesce(b.scrutin, a.scrutin) AS scrutin, d.poll_id, coalesce(b.scenario_id, a.scenario_id) AS scenario_id,
       coalesce(b.name, a.name) AS candidat, d.recu_le, d.fichier,
       CASE WHEN a.name IS NULL THEN 'ajouté' WHEN b.name IS NULL THEN 'retiré' ELSE 'modifié' END AS nature,
       a.score AS avant, b.score AS apres
FROM (SELECT *, lag(recu_le) OVER w AS old_recu_le, lag(fichier) OVER w AS old_fichier
      FROM (SELECT DISTINCT poll_id, recu_le, fichier FROM first_round_polls WHERE candidat IS NOT NULL)
      WINDOW w AS (PARTITION BY poll_id ORDER BY recu_le, fichier)) d
JOIN (SELECT DISTINCT poll_id, scenario_id, candidat_normalise AS name FROM delivered_first_round
      WHERE candidat IS NOT NULL) n ON n.poll_id = d.poll_id
LEFT JOIN (SELECT *, candidat_normalise AS name FROM delivered_first_round WHERE candidat IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY poll_id, recu_le, fichier, scenario_id, candidat_normalise ORDER BY ligne) = 1) a
  ON a.poll_id = d.poll_id AND a.recu_le = d.old_recu_le AND a.fichier = d.old_fichier
     AND a.scenario_id = n.scenario_id AND a.name = n.name
LEFT JOIN (SELECT *, candidat_normalise AS name FROM delivered_first_round WHERE candidat IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY poll_id, recu_le, fichier, scenario_id, candidat_normalise ORDER BY ligne) = 1) b
  ON b.poll_id = d.poll_id AND b.recu_le = d.recu_le AND b.fichier = d.fichier
     AND b.scenario_id = n.scenario_id AND b.name = n.name
WHERE d.old_fichier IS NOT NULL AND (a.name IS NOT NULL OR b.name IS NOT NULL)
  AND (a.name IS NULL OR b.name IS NULL OR a.score IS DISTINCT FROM b.score)
