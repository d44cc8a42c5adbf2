SELECT season_id, team_name, player_name, count() AS total_records,
    ifnull(string_agg(position, ', ' ORDER BY position), '') AS positions_logged
FROM {{player_season_totals}}
WHERE team_name IS NOT NULL
GROUP BY ALL
HAVING total_records > 2
