SELECT scrutin, duel, candidat, score FROM (
  SELECT *, row_number() OVER (PARTITION BY scrutin, duel
         ORDER BY score DESC NULLS LAST, candidat ASC NULLS LAST, recu_le, fichier, ligne) AS rn
  FROM current_runoff WHERE duel IS NOT NULL)
WHERE rn = 1
