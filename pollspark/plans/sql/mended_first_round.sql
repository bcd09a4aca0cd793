-- Current typed first-round table of the mended deliveries: latest delivery of each wave, copies once,
-- numbers parsed, sample weight and canonical name added.
SELECT scrutin, publication, terrain_start, terrain_end, institut, commanditaire,
       poll_id, scenario_id, scenario, candidat, score, echantillon_exprimes,
       couverture, source_url, fichier, ligne, recu_le,
       sqrt(greatest(coalesce(echantillon_exprimes, 1000.0), 1.0)) AS poids,
       coalesce(a.candidat_normalise, p.candidat) AS candidat_normalise
FROM (
  SELECT scrutin, publication, terrain_start, terrain_end, institut, commanditaire,
         poll_id, scenario_id, scenario, candidat,
         CASE WHEN regexp_full_match(trim(score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(score) AS DOUBLE) END AS score,
         CASE WHEN regexp_full_match(trim(echantillon_exprimes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(echantillon_exprimes) AS DOUBLE) END AS echantillon_exprimes,
         couverture, source_url, fichier, ligne, recu_le
  FROM (
    SELECT DISTINCT * EXCLUDE (delivery_rank) FROM (
      SELECT *, rank() OVER (PARTITION BY poll_id ORDER BY recu_le DESC, fichier DESC) AS delivery_rank
      FROM mended_deliveries)
    WHERE delivery_rank = 1)
) p
LEFT JOIN candidate_aliases a ON p.candidat = a.alias
