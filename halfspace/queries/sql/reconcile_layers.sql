WITH layers AS (
    SELECT 'bronze' AS layer, * FROM {{lineups_with_teams}}
    UNION ALL BY NAME SELECT 'silver' AS layer, * FROM {{silver_lineups}}
    UNION ALL BY NAME SELECT 'gold' AS layer, * FROM {{gold_player_match}}
)
SELECT season_id, team_name,
    count(DISTINCT match_id) FILTER (layer = 'bronze') AS matches_bronze,
    count(DISTINCT player_id) FILTER (layer = 'bronze') AS players_bronze,
    ifnull(sum(minutes_played) FILTER (layer = 'bronze'), 0)::BIGINT AS minutes_bronze,
    count(DISTINCT match_id) FILTER (layer = 'silver') AS matches_silver,
    count(DISTINCT player_id) FILTER (layer = 'silver') AS players_silver,
    ifnull(sum(minutes_played) FILTER (layer = 'silver'), 0)::BIGINT AS minutes_silver,
    count(DISTINCT match_id) FILTER (layer = 'gold') AS matches_gold,
    count(DISTINCT player_id) FILTER (layer = 'gold') AS players_gold,
    ifnull(sum(minutes_played) FILTER (layer = 'gold'), 0)::BIGINT AS minutes_gold,
    minutes_silver = minutes_gold AS minutes_match,
    matches_silver = matches_gold AS matches_match,
    minutes_bronze = minutes_silver AS bronze_minutes_match
FROM layers
GROUP BY season_id, team_name
