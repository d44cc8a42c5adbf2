WITH ended AS (
    FROM {{current_calendar}} WHERE status = 'Ended' AND round >= 1
), stops AS (
    SELECT season_id, min(round) AS stop_round
    FROM (SELECT season_id, unnest([1, round + 1]) AS round FROM ended) ANTI JOIN ended USING (season_id, round)
    GROUP BY ALL
)
SELECT match_id, season_id, round, stop_round FROM ended JOIN stops USING (season_id) WHERE round < stop_round
