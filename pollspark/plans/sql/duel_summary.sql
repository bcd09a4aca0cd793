SELECT first(scrutin ORDER BY rn) AS scrutin, duel_id, first(duel ORDER BY rn) AS duel,
       first(candidat ORDER BY rn) AS winner, first(score ORDER BY rn) AS score,
       CASE WHEN count(*) >= 2
            THEN first(score ORDER BY rn) - max(CASE WHEN rn = 2 THEN score END) END AS margin,
       first(nsp_pct ORDER BY rn) AS nsp_pct,
       CAST(trunc(first(echantillon_exprimes ORDER BY rn)) AS BIGINT) AS base,
       max(terrain_end) AS latest_date
FROM (SELECT *, row_number() OVER (PARTITION BY duel_id
             ORDER BY score DESC NULLS LAST, candidat ASC NULLS LAST, recu_le, fichier, ligne) AS rn
      FROM current_runoff)
GROUP BY duel_id
