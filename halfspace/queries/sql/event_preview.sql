SELECT
    row_number() OVER (
        ORDER BY round, match_id, player_id, event_category, player_coordinates_x, player_coordinates_y
    )::INT AS line_no,
    round, match_id, home_team, player_id, player_name, event_category, player_coordinates_x, player_coordinates_y
FROM {{silver_actions}}
WHERE event_category IN ('passes', 'shots', 'duels')
QUALIFY line_no <= 10
