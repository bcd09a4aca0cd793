SELECT w.scrutin, w.poll_id, w.livraisons, w.lignes - d.distinct_rows AS lignes_repetees,
       w.premiere_reception, w.derniere_reception
FROM (SELECT poll_id, max(scrutin) AS scrutin, count(DISTINCT (recu_le, fichier)) AS livraisons,
             count(*) AS lignes, min(recu_le) AS premiere_reception,
             max(recu_le) AS derniere_reception
      FROM first_round_polls GROUP BY poll_id) w
JOIN (SELECT poll_id, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM first_round_polls) GROUP BY poll_id) d
  ON w.poll_id = d.poll_id
WHERE w.livraisons > 1 OR w.lignes - d.distinct_rows > 0
