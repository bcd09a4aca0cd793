SELECT scrutin, duel_id, duel, terrain_end, institut, candidat, score,
       echantillon_exprimes, nsp_pct, fichier, ligne, recu_le
FROM current_runoff
WHERE scrutin = 'NAT-2027-0001' AND duel = 'Hélène Vautrin / Rémi Castagnac vs Édith Lormier'
ORDER BY score DESC NULLS LAST, candidat ASC NULLS LAST, recu_le, fichier, ligne
