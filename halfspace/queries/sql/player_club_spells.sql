WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY start_timestamp, match_id) AS step,
        step - row_number() OVER (PARTITION BY player_id, team_name ORDER BY start_timestamp, match_id) AS run
    FROM {{gold_player_match}} JOIN (SELECT match_id, start_timestamp FROM {{current_calendar}}) USING (match_id)
    WHERE team_name IS NOT NULL AND start_timestamp IS NOT NULL
), spells AS (
    SELECT player_id, team_name, min(step) AS first_step,
        min(start_timestamp) AS first_start, max(start_timestamp) AS last_start, count() AS matches,
        sum(ifnull(minutes_played, 0))::BIGINT AS total_minutes, sum(xt_total::DECIMAL(18, 4))::DOUBLE AS xt_total
    FROM runs
    GROUP BY player_id, team_name, run
)
SELECT player_id, row_number() OVER career::INT AS spell_no, team_name, lag(team_name) OVER career AS previous_team,
    * EXCLUDE (player_id, team_name, first_step), xt_total / nullif(total_minutes, 0) * 90 AS xt_p90
FROM spells
WINDOW career AS (PARTITION BY player_id ORDER BY first_step)
