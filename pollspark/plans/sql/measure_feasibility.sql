SELECT scrutin, candidat, mesure, vehicule_juridique, contrainte_europeenne,
       contrainte_politique, financement_identifie, precision_chiffrage, fichier, ligne
FROM distinct_measures WHERE categorie IS NOT NULL
