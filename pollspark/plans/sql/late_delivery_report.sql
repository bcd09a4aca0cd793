SELECT scrutin, poll_id, terrain_end, premiere_reception, retard_jours FROM (
  SELECT max(scrutin) AS scrutin, poll_id, max(terrain_end) AS terrain_end,
         min(recu_le) AS premiere_reception,
         CAST(date_diff('day', max(terrain_end), CAST(min(recu_le) AS DATE)) AS INTEGER) AS retard_jours
  FROM first_round_polls GROUP BY poll_id)
WHERE retard_jours > 14
