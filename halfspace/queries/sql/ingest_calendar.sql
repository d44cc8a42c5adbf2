WITH stored AS (
    FROM {{current_calendar}}
), fetched AS (
    SELECT DISTINCT ON (match_id) match_id, home_team, away_team, round, status, start_timestamp, season_id
    FROM {{parse_calendar_pages}} SEMI JOIN {{accepted_rounds}} USING (response_id)
    WHERE match_id IS NOT NULL
    ORDER BY match_id, round DESC, response_id DESC, item_no DESC
)
SELECT *, 'kept' AS row_source FROM stored ANTI JOIN fetched USING (match_id)
UNION ALL
SELECT *, if(match_id IN (SELECT match_id FROM stored), 'replaced', 'inserted') FROM fetched
