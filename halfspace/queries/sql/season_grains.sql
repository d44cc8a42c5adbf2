-- Season totals at three grains: by 'position', 'overall', and by 'club'.
WITH appearances AS (
    FROM {{summable_player_match}}
), labelled AS (
    SELECT *, 'position' AS grain, NULL AS club FROM appearances WHERE position IS DISTINCT FROM 'TOTAL'
    UNION ALL SELECT * REPLACE ('TOTAL' AS position), 'overall', NULL FROM appearances
    UNION ALL SELECT *, 'club', [player_name, team_name] FROM appearances
)
SELECT grain, season_id, player_id,
    arg_max(COLUMNS('^(player|team)_name$'), [round, match_id]), position,
    sum(minutes_played)::BIGINT AS total_minutes, count(DISTINCT match_id) AS matches_played,
    count() FILTER (is_starter) AS matches_started,
    count() FILTER (minutes_played > 0 AND NOT is_starter) AS sub_appearances,
    round(sum(minutes_played) / count(minutes_played), 1) AS avg_minutes_per_match,
    sum(COLUMNS('^m_(xt_.*)'))::DOUBLE AS "\1",
    sum(COLUMNS('^m_([^xs].*|shots_total)'))::BIGINT AS "\1",
    sum(COLUMNS('^m_((xg|xgot|sav)_total)'))::DOUBLE AS "\1"
FROM (SELECT player_name, * EXCLUDE (player_name) FROM labelled)
GROUP BY grain, season_id, player_id, position, club
