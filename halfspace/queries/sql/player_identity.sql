WITH lineups AS (
    SELECT *, count(position) OVER (PARTITION BY season_id, player_id, position) AS times FROM {{silver_lineups}}
)
SELECT season_id, player_id, arg_max(player_name, [round, match_id]) AS player_name,
    ifnull(first(position ORDER BY times DESC, position), 'Unknown') AS position,
    count(DISTINCT match_id) AS matches_called, count() FILTER (is_starter) AS starts,
    ifnull(sum(minutes_played), 0)::BIGINT AS total_minutes
FROM lineups
GROUP BY season_id, player_id
