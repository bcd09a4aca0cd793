SELECT * FROM (
WITH polls AS (
  SELECT p.*, lower(trim(nfc_normalize(p.candidat_normalise))) AS name, niveau, region, inscrits
  FROM current_first_round p JOIN (SELECT DISTINCT * FROM contests) c USING (scrutin)
  WHERE scenario = 'Liste complète' AND institut IS NOT NULL AND p.candidat_normalise IS NOT NULL
    AND score IS NOT NULL AND region IS NOT NULL AND inscrits > 0),
parties AS (
  SELECT scrutin, lower(trim(nfc_normalize(coalesce(a.candidat_normalise, m.candidat)))) AS name,
         first(parti ORDER BY fichier, ligne) AS parti
  FROM policy_measures m LEFT JOIN candidate_aliases a ON m.candidat = a.alias
  WHERE parti IS NOT NULL GROUP BY 1, 2),
standing AS (SELECT p.*, coalesce(parti, 'Inconnu') AS parti FROM polls p LEFT JOIN parties USING (scrutin, name)),
waves AS (SELECT niveau, region, inscrits, scrutin, scenario_id, max(poids) AS poids FROM polls GROUP BY ALL),
-- every party of a region in every scenario of its contests, 0 without rows
sums AS (
  SELECT w.*, r.parti, coalesce(s.score, 0) AS score, s.score IS NOT NULL AS stands
  FROM waves w JOIN (SELECT DISTINCT niveau, region, parti FROM standing) r USING (niveau, region)
  LEFT JOIN (SELECT scenario_id, scrutin, parti, sum(score) AS score FROM standing GROUP BY ALL) s
    ON s.scrutin = w.scrutin AND s.scenario_id = w.scenario_id AND s.parti = r.parti)
SELECT niveau, region, parti, sum(support * inscrits) / sum(inscrits) AS score,
       count(*) FILTER (stands) AS scrutins
FROM (SELECT niveau, region, parti, scrutin, inscrits, sum(score * poids) / sum(poids) AS support, bool_or(stands) AS stands
      FROM sums GROUP BY niveau, region, parti, scrutin, inscrits)
GROUP BY niveau, region, parti)
