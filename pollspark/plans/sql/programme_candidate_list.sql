SELECT scrutin, candidat,
       CAST(row_number() OVER (PARTITION BY scrutin ORDER BY first_fichier, first_ligne) AS INTEGER) AS position
FROM (SELECT scrutin, candidat, arg_min(fichier, (fichier, ligne)) AS first_fichier,
             arg_min(ligne, (fichier, ligne)) AS first_ligne
      FROM policy_measures GROUP BY scrutin, candidat)
