SELECT scrutin, duel,
       CAST(row_number() OVER (PARTITION BY scrutin ORDER BY first_recu, first_fichier, first_ligne) AS INTEGER) AS position
FROM (SELECT scrutin, duel,
             arg_min(recu_le, (recu_le, fichier, ligne)) AS first_recu,
             arg_min(fichier, (recu_le, fichier, ligne)) AS first_fichier,
             arg_min(ligne, (recu_le, fichier, ligne)) AS first_ligne
      FROM current_runoff GROUP BY scrutin, duel)
