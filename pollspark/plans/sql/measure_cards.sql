SELECT scrutin, candidat, mesure, sens_budgetaire, precision_chiffrage,
       financement_identifie, statut_2027, realite_economique, realite_politique,
       vehicule_juridique, contrainte_europeenne, source_officielle
FROM (SELECT *, row_number() OVER (PARTITION BY scrutin, candidat, mesure ORDER BY fichier, ligne) AS rn
      FROM policy_measures WHERE categorie IS NOT NULL)
WHERE rn = 1
