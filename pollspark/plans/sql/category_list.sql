SELECT categorie, CAST(row_number() OVER (ORDER BY categorie) AS INTEGER) AS position
FROM (SELECT DISTINCT categorie FROM policy_measures WHERE categorie IS NOT NULL)
