SELECT * FROM (
WITH lineups AS (
  SELECT scrutin, poll_id, scenario_id, min(scenario) AS scenario FROM mended_first_round
  GROUP BY scrutin, poll_id, scenario_id
  HAVING count(*) = count(*) FILTER (couverture = 'complet') AND count(*) = count(scenario)
     AND count(DISTINCT scenario) = 1 AND count(*) = count(candidat)),
scores AS (SELECT poll_id, scenario_id, candidat_normalise AS candidat,
                  CASE WHEN count(score) = count(*) THEN avg(score) END AS score
           FROM mended_first_round GROUP BY ALL)
SELECT scrutin, scenario_a, scenario_b, candidat, avg(score_b - score_a) AS ecart, count(*) AS comparaisons
FROM (SELECT p.*, n.candidat, CASE WHEN x.candidat IS NULL THEN 0 ELSE x.score END AS score_a,
             CASE WHEN y.candidat IS NULL THEN 0 ELSE y.score END AS score_b
      FROM (SELECT a.scrutin, a.poll_id, a.scenario AS scenario_a, b.scenario AS scenario_b,
                   a.scenario_id AS id_a, b.scenario_id AS id_b
            FROM lineups a JOIN lineups b ON a.scrutin = b.scrutin AND a.poll_id = b.poll_id AND a.scenario < b.scenario) p
      JOIN (SELECT DISTINCT poll_id, scenario_id, candidat FROM scores) n
        ON n.poll_id = p.poll_id AND n.scenario_id IN (p.id_a, p.id_b)
      LEFT JOIN scores x ON x.poll_id = p.poll_id AND x.scenario_id = p.id_a AND x.candidat = n.candidat
      LEFT JOIN scores y ON y.poll_id = p.poll_id AND y.scenario_id = p.id_b AND y.candidat = n.candidat
      GROUP BY ALL)
WHERE score_a IS NOT NULL AND score_b IS NOT NULL
GROUP BY scrutin, scenario_a, scenario_b, candidat)
