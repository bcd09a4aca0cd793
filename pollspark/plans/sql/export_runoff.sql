SELECT scrutin, publication, terrain_start, terrain_end, institut, commanditaire, duel_id,
       duel, candidat, score, echantillon_exprimes, nsp_pct, source_url
FROM current_runoff
ORDER BY recu_le, fichier, ligne
