WITH RECURSIVE pages AS (
    SELECT page.season_id, page.round, response_id, count(*)::INT AS listed_matches,
        bool_and(
            status IS NOT DISTINCT FROM 'Not started' AND coalesce(start_timestamp > epoch(fetched_at), true)
        ) AS all_future
    FROM (
        SELECT DISTINCT ON (season_id, round) * FROM api_responses WHERE kind = 'calendar'
        ORDER BY season_id, round, fetched_at DESC, response_id DESC
    ) page
    JOIN {{parse_calendar_pages}} USING (response_id)
    GROUP BY ALL
), scan AS (
    SELECT pages.*, true AS goes_on FROM pages JOIN {{resume_rounds}} USING (season_id) WHERE round = resume_round
    UNION ALL
    SELECT pages.*, NOT pages.all_future
    FROM scan JOIN pages ON pages.season_id = scan.season_id AND pages.round = scan.round::BIGINT + 1
    WHERE goes_on
)
SELECT * EXCLUDE (goes_on) FROM scan
