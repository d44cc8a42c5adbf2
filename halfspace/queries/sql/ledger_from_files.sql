WITH named AS (
    SELECT *, split_part(file_path, '/', 1) AS kind, regexp_extract_all(file_path, '[0-9]+') AS ids
    FROM stored_files
    WHERE regexp_replace(file_path, '[0-9]+', '0', 'g') IN (
        'events/match_0_player_0.parquet', 'events/match_0_player_0.empty',
        'shots/match_0_shots.parquet', 'shots/match_0.empty'
    )
)
SELECT kind, try_cast(ids[1] AS BIGINT) AS match_id, try_cast(ids[2] AS BIGINT) AS player_id,
    max(if(file_path LIKE '%.parquet', 'loaded', 'empty')) AS state,
    sum(size_bytes)::BIGINT AS size_bytes, min(modified_at) AS settled_at
FROM named
WHERE match_id IS NOT NULL AND (kind = 'shots' OR player_id IS NOT NULL)
GROUP BY ALL
