SELECT scrutin, candidat, suggestion, lignes FROM (
  SELECT scrutin, candidat, lignes,
         count(*) OVER (PARTITION BY scrutin, fold) AS names,
         row_number() OVER (PARTITION BY scrutin, fold ORDER BY lignes DESC, candidat) AS rk,
         first(candidat) OVER (PARTITION BY scrutin, fold ORDER BY lignes DESC, candidat) AS suggestion
  FROM (SELECT scrutin, candidat, count(*) AS lignes,
               lower(regexp_replace(nfc_normalize(candidat), '^\s+|\s+$', '', 'g')) AS fold
        FROM current_first_round WHERE candidat IS NOT NULL
        GROUP BY scrutin, candidat))
WHERE names >= 2 AND rk > 1
