WITH totals AS (
    SELECT season_id, team_name, count() AS played, count() FILTER (match_result = 'W') AS won,
        count() FILTER (match_result = 'D') AS drawn, count() FILTER (match_result = 'L') AS lost,
        3 * won + drawn AS points, sum(COLUMNS('^goals_.*'))::BIGINT AS "\0",
        sum(COLUMNS('^(xg_for|xg_against|xt_total|xt_conceded)$')::DECIMAL(28, 4))::DOUBLE AS "\0"
    FROM {{gold_team_match}}
    WHERE team_name IS NOT NULL AND goals_against IS NOT NULL
    GROUP BY season_id, team_name
)
SELECT season_id, team_name,
    row_number() OVER (
        PARTITION BY season_id ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team_name
    )::INT AS place,
    * EXCLUDE (season_id, team_name)
FROM totals
