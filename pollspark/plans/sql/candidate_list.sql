SELECT scrutin, scenario, candidat,
       CAST(row_number() OVER (PARTITION BY scrutin, scenario ORDER BY candidat) AS INTEGER) AS position
FROM (SELECT DISTINCT scrutin, scenario, candidat_normalise AS candidat
      FROM current_first_round
      WHERE institut IS NOT NULL AND scenario IS NOT NULL AND candidat_normalise IS NOT NULL)
