SELECT scrutin, candidat_normalise, candidat, count(*) AS lignes,
       count(DISTINCT poll_id) AS vagues
FROM current_first_round WHERE candidat IS NOT NULL
GROUP BY scrutin, candidat_normalise, candidat
