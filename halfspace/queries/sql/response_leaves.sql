-- Every value inside an item that is not itself an object.
WITH RECURSIVE nodes AS (
    SELECT kind, response_id, fetched_at, list_name, item_no, NULL::VARCHAR AS field_path, item AS node
    FROM {{response_items}}
    UNION ALL
    SELECT kind, response_id, fetched_at, list_name, item_no, concat_ws('.', field_path, child),
        json_extract(node, '/' || replace(replace(child, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(node)) AS child FROM nodes WHERE json_type(node) = 'OBJECT')
)
SELECT *, CASE coalesce(json_type(node), 'NULL')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null'
    ELSE 'number' END AS value_type
FROM nodes
WHERE field_path IS NOT NULL AND json_type(node) IS DISTINCT FROM 'OBJECT'
