-- Current typed runoff table: latest delivery of each question, copies once,
-- score parsed.
SELECT scrutin, publication, terrain_start, terrain_end, institut, commanditaire,
       duel_id, duel, candidat,
       CASE WHEN regexp_full_match(trim(score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(score) AS DOUBLE) END AS score,
       echantillon_exprimes, nsp_pct, source_url, fichier, ligne, recu_le
FROM (
  SELECT DISTINCT * EXCLUDE (delivery_rank) FROM (
    SELECT *, rank() OVER (PARTITION BY duel_id ORDER BY recu_le DESC, fichier DESC) AS delivery_rank
    FROM runoff_polls)
  WHERE delivery_rank = 1)
