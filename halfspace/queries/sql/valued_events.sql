-- Every action with its geometry and both models' values, the latter as decimals.
-- The grid is the expected threat of each cell: a row per zone across the pitch, running towards the attacked goal.
WITH grid(y, cells) AS (VALUES
    (0, [0.00638, 0.00779, 0.00844, 0.00927, 0.01126, 0.01248, 0.01473, 0.01853, 0.02412, 0.02755, 0.03467, 0.03792]),
    (1, [0.00739, 0.00896, 0.00977, 0.01070, 0.01275, 0.01400, 0.01683, 0.02122, 0.02756, 0.03178, 0.05812, 0.04617]),
    (2, [0.00846, 0.01022, 0.01115, 0.01214, 0.01423, 0.01549, 0.01852, 0.02412, 0.03046, 0.03608, 0.09139, 0.06388]),
    (3, [0.00958, 0.01132, 0.01228, 0.01322, 0.01511, 0.01633, 0.01948, 0.02534, 0.03185, 0.03819, 0.11186, 0.07436]),
    (4, [0.00958, 0.01132, 0.01228, 0.01322, 0.01511, 0.01633, 0.01948, 0.02534, 0.03185, 0.03819, 0.11186, 0.07436]),
    (5, [0.00846, 0.01022, 0.01115, 0.01214, 0.01423, 0.01549, 0.01852, 0.02412, 0.03046, 0.03608, 0.09139, 0.06388]),
    (6, [0.00739, 0.00896, 0.00977, 0.01070, 0.01275, 0.01400, 0.01683, 0.02122, 0.02756, 0.03178, 0.05812, 0.04617]),
    (7, [0.00638, 0.00779, 0.00844, 0.00927, 0.01126, 0.01248, 0.01473, 0.01853, 0.02412, 0.02755, 0.03467, 0.03792])
), shares AS (
    SELECT *, player_coordinates_x / 100 AS x0, player_coordinates_y / 100 AS y0,
        pass_end_coordinates_x / 100 AS x1, pass_end_coordinates_y / 100 AS y1
    FROM raw_events
), placed AS (
    SELECT *,
        round(x0 * 105, 3) + 0 AS x_origen_m, round(y0 * 68, 3) + 0 AS y_origen_m,
        round(x1 * 105, 3) + 0 AS x_destino_m, round(y1 * 68, 3) + 0 AS y_destino_m,
        round(x1 * 105 - x0 * 105, 3) + 0 AS progression_x_m,
        round(sqrt((x1 * 105 - x0 * 105) ** 2 + (y1 * 68 - y0 * 68) ** 2), 3) AS distance_m,
        if(x0 < 0, 0, if(x0 >= 1, 11, floor(x0 * 12)))::INT AS xt_zona_x_origen,
        if(y0 < 0, 0, if(y0 >= 1, 7, floor(y0 * 8)))::INT AS xt_zona_y_origen,
        if(x1 < 0, 0, if(x1 >= 1, 11, floor(x1 * 12)))::INT AS xt_zona_x_destino,
        if(y1 < 0, 0, if(y1 >= 1, 7, floor(y1 * 8)))::INT AS xt_zona_y_destino
    FROM shares
), looked_up AS (
    SELECT placed.*, event_action_type AS type, ifnull(outcome, false) AS won,
        ifnull(origin.cells[xt_zona_x_origen + 1], 0) AS o, target.cells[xt_zona_x_destino + 1] AS d
    FROM placed
    LEFT JOIN grid origin ON origin.y = xt_zona_y_origen
    LEFT JOIN grid target ON target.y = xt_zona_y_destino
)
SELECT *,
    if(d > o AND (event_category = 'passes' AND won OR type = 'ball-carry'), d - o, 0) AS gain,
    if(NOT won AND (event_category = 'passes' OR type = 'dribble'), o, 0) AS risk,
    ifnull(d, 0) - o AS change,
    CASE
        WHEN event_category = 'passes' AND (NOT won OR d IS NULL)
            THEN if(is_long_ball OR progression_x_m > 20, -0.70 * o, -o)
        WHEN event_category = 'passes' AND d > o AND type = 'cross' THEN 0.75 * change
        WHEN event_category = 'passes' AND d > o AND is_long_ball AND progression_x_m > 25 THEN 1.15 * change
        WHEN event_category = 'passes' OR type = 'ball-carry' THEN change
        WHEN type = 'dribble' THEN if(won, 0.20 * o, -o)
        WHEN event_category = 'defensive' AND type = 'interception' THEN 0.50 * o
        WHEN event_category = 'defensive' AND type = 'ball-recovery' THEN 0.35 * o
        WHEN event_category = 'defensive' AND type = 'tackle' THEN if(won, 0.25, -0.25) * o
        ELSE 0
    END AS adjusted
FROM looked_up
