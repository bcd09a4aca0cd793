SELECT scrutin, candidat, mesure, categorie, sens_budgetaire, statut_2027,
       precision_chiffrage, financement_identifie, niveau_confiance, fichier, ligne
FROM distinct_measures WHERE categorie IS NOT NULL
