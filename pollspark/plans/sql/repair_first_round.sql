SELECT r.* REPLACE (
  regexp_replace(score, '^(\s*[+-]?[0-9]+),([0-9]+\s*)$', '\1.\2') AS score,
  CASE WHEN regexp_full_match(echantillon_exprimes, '\s*[0-9]{1,3}([\s\x{00A0}\x{2007}\x{202F}][0-9]{3})+\s*')
       THEN regexp_replace(trim(echantillon_exprimes), '[\s\x{00A0}\x{2007}\x{202F}]', '', 'g')
       ELSE echantillon_exprimes END AS echantillon_exprimes,
  CASE WHEN candidat IN (SELECT alias FROM candidate_aliases UNION SELECT candidat_normalise FROM candidate_aliases)
       THEN candidat ELSE coalesce(listed, usual) END AS candidat)
FROM (SELECT DISTINCT * FROM first_round_polls) r
LEFT JOIN (SELECT lower(trim(nfc_normalize(name))) AS fold, min(name) AS listed
           FROM (SELECT alias AS name FROM candidate_aliases UNION SELECT candidat_normalise FROM candidate_aliases)
           GROUP BY 1) k ON k.fold = lower(trim(nfc_normalize(candidat)))
LEFT JOIN (SELECT scrutin AS contest, fold AS own_fold, first(candidat ORDER BY n DESC, candidat) AS usual
           FROM (SELECT scrutin, candidat, lower(trim(nfc_normalize(candidat))) AS fold, count(*) AS n
                 FROM (SELECT DISTINCT * FROM first_round_polls)
                 WHERE candidat NOT IN (SELECT alias FROM candidate_aliases UNION SELECT candidat_normalise FROM candidate_aliases)
                 GROUP BY ALL)
           GROUP BY ALL) u ON u.contest = scrutin AND u.own_fold = lower(trim(nfc_normalize(candidat)))
