SELECT scrutin, candidat, mesure, categorie, sens_budgetaire, montant_externe_bas_mde,
       montant_externe_haut_mde, statut_2027, fichier, ligne
FROM distinct_measures
WHERE candidat IN ('Hélène Vautrin / Rémi Castagnac', 'Bastien Varennes', 'Édith Lormier')
  AND categorie IN ('Soins', 'Mobilités')
