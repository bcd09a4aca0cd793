-- Lines of all first-round deliveries, each once, with numbers parsed, sample
-- weight and canonical name.
SELECT p.* REPLACE (
         CASE WHEN regexp_full_match(trim(p.score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(p.score) AS DOUBLE) END AS score),
       sqrt(greatest(coalesce(
         CASE WHEN regexp_full_match(trim(echantillon_exprimes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(echantillon_exprimes) AS DOUBLE) END, 1000.0), 1.0)) AS poids,
       coalesce(a.candidat_normalise, p.candidat) AS candidat_normalise
FROM (SELECT DISTINCT * FROM first_round_polls) p LEFT JOIN candidate_aliases a ON p.candidat = a.alias
