SELECT season_id, team_name,
    row_number() OVER (
        PARTITION BY season_id, team_name ORDER BY clearances DESC, recoveries DESC, match_id, player_id
    )::INT AS place,
    match_id, player_id, player_name, position, minutes_played,
    recoveries, interceptions, tackles_won, clearances, progressive_passes
FROM {{gold_player_match}}
WHERE minutes_played > 45 AND team_name IS NOT NULL
QUALIFY place <= 5
