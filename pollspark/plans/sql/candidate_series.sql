SELECT terrain_end, score, institut, poids, commanditaire, couverture, fichier, ligne, recu_le
FROM current_first_round
WHERE institut IS NOT NULL AND scrutin = 'NAT-2027-0001'
  AND scenario = 'Hypothèse Varennes au centre' AND candidat_normalise = 'Candidat LPN'
