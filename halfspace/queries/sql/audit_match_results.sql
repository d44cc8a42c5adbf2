WITH goals AS (
    SELECT match_id, id, if(goal_type = 'own', NOT is_home, is_home) AS for_home
    FROM raw_shots
    WHERE shot_type = 'goal'
), compared AS (
    SELECT match_id, season_id, goals_for AS gold_home_goals, goals_against AS gold_away_goals,
        match_result AS gold_result,
        count(DISTINCT id) FILTER (for_home) AS feed_home_goals,
        count(DISTINCT id) FILTER (NOT for_home) AS feed_away_goals
    FROM {{gold_team_match}} LEFT JOIN goals USING (match_id)
    WHERE team_side = 'home' AND goals_against IS NOT NULL
    GROUP BY ALL
)
SELECT *, ['L', 'D', 'W'][2 + sign(feed_home_goals - feed_away_goals)] AS feed_result,
    feed_result != gold_result AS result_differs
FROM compared
