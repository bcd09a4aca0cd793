SELECT scrutin, duel, candidat, avg(score) AS score
FROM current_runoff
WHERE duel IS NOT NULL AND candidat IS NOT NULL AND score IS NOT NULL
GROUP BY scrutin, duel, candidat
