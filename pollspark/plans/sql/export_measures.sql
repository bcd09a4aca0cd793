SELECT scrutin, candidat, parti, mesure, categorie, sens_budgetaire, montant_annonce_mde,
       montant_externe_bas_mde, montant_externe_haut_mde, horizon, financement_annonce,
       source_officielle, date_source, statut_2027, precision_chiffrage, financement_identifie,
       vehicule_juridique, contrainte_europeenne, contrainte_politique, realite_economique,
       realite_politique, niveau_confiance
FROM distinct_measures WHERE categorie IS NOT NULL
ORDER BY fichier, ligne
