-- Every element of the lists that a valid, readable response holds.
WITH named AS (
    SELECT *, unnest(CASE kind
        WHEN 'calendar' THEN ['events']
        WHEN 'lineups' THEN ['home', 'away']
        WHEN 'shots' THEN ['shotmap']
        ELSE json_keys(doc)
    END) AS list_name
    FROM {{readable_responses}}
    WHERE is_valid AND doc IS NOT NULL
), found AS (
    SELECT * EXCLUDE (body, doc), json_extract(
        doc, '/' || replace(replace(list_name, '~', '~0'), '/', '~1') || if(kind = 'lineups', '/players', '')
    ) AS node
    FROM named
), lists AS (
    SELECT * EXCLUDE (node), json_extract(node, '$[*]') AS items FROM found WHERE json_type(node) = 'ARRAY'
)
SELECT * EXCLUDE (items), (generate_subscripts(items, 1) - 1)::INT AS item_no, unnest(items) AS item FROM lists
