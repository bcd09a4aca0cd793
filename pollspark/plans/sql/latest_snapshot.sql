SELECT scrutin, scenario, scenario_id, poll_id, institut, terrain_end, candidat,
       candidat_normalise, score, fichier, ligne, recu_le
FROM (SELECT *, max(terrain_end) OVER (PARTITION BY scrutin, scenario) AS last_day
      FROM current_first_round WHERE institut IS NOT NULL AND scenario IS NOT NULL)
WHERE terrain_end = last_day
