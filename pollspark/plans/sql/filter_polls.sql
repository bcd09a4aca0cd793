SELECT scrutin, terrain_end, institut, commanditaire, poll_id, scenario_id, scenario,
       candidat, candidat_normalise, score, poids, fichier, ligne, recu_le
FROM current_first_round
WHERE scrutin = 'NAT-2027-0001' AND scenario = 'Hypothèse Lormier au centre'
  AND institut IN ('Panoptia', 'Opinia')
