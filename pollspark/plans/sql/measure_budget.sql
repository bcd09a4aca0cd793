SELECT scrutin, candidat, mesure, sens_budgetaire, montant_annonce_mde,
       montant_externe_bas_mde, montant_externe_haut_mde, financement_annonce, fichier, ligne
FROM distinct_measures WHERE categorie IS NOT NULL
