SELECT 'lineups' AS table_name, count(*) AS row_count, count(DISTINCT match_id) AS matches,
    count(DISTINCT player_id) AS players, ifnull(sum(minutes_played), 0)::DOUBLE AS control_total
FROM {{silver_lineups}}
UNION ALL
SELECT 'shots', count(*), count(DISTINCT match_id), count(DISTINCT player_id), ifnull(sum(xg), 0)::VARCHAR::DOUBLE
FROM {{decimal_shots}}
UNION ALL
SELECT 'actions', count(*), count(DISTINCT match_id), count(DISTINCT player_id), ifnull(sum(gain), 0)::DOUBLE
FROM {{valued_events}}
