SELECT scrutin, candidat, mesure, sens_budgetaire, montant_externe_bas_mde,
       montant_externe_haut_mde,
       (coalesce(montant_externe_bas_mde, montant_externe_haut_mde)
        + coalesce(montant_externe_haut_mde, montant_externe_bas_mde)) / 2 AS milieu_estimation_mde,
       fichier, ligne
FROM distinct_measures
WHERE categorie IS NOT NULL
  AND (montant_externe_bas_mde IS NOT NULL OR montant_externe_haut_mde IS NOT NULL)
ORDER BY milieu_estimation_mde, fichier, ligne
