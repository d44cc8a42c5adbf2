-- The brute-force answer: every pair in a cohort is compared.
WITH profiles AS (
    SELECT season_id, player_id, position, list_transform(percentiles, lambda value: round(value * 10)) AS profile
    FROM (
        SELECT *, [*COLUMNS('^pct_')] AS percentiles
        FROM (SELECT * EXCLUDE (pct_sav_quality) FROM {{gold_scouting_percentiles}})
    )
)
SELECT season_id, own.player_id, position,
    row_number() OVER (
        PARTITION BY season_id, own.player_id, position
        ORDER BY list_distance(own.profile, other.profile), other.player_id
    )::INT AS place,
    other.player_id AS similar_player_id, list_distance(own.profile, other.profile) / 10 AS distance
FROM profiles own JOIN profiles other USING (season_id, position)
WHERE own.player_id != other.player_id
QUALIFY place <= 5
