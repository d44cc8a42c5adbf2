-- Every stored lineup row of a known match, repeats included.
SELECT season_id, listed.round, match_id,
    if(team_side = 'home', home_team, if(team_side = 'away', away_team, 'unknown')) AS team_name,
    team_side, player_id, player_name, player_position AS position, is_starter, minutes_played
FROM raw_lineups listed JOIN {{current_calendar}} USING (match_id)
