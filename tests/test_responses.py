from halfspace import schemas
from halfspace.operators.fields import (
    drop_columns_matching,
    flatten_fields,
    flatten_structs,
)
from halfspace.operators.responses import (
    classify_responses,
    parse_events,
    parse_lineups,
)
from tests.rows import make_events_body, make_df, make_response, values

# Deliberately malformed response bodies: none is a single valid JSON object.
MALFORMED_BODIES = (
    None,
    "",
    "[]",
    "null",
    "<html></html>",
    '{"passes": [{}',
    '{"passes": [{}]} x',
    '{"passes": [{}]}]',
    '{"passes": [{}]}, 0',
    '{"passes": [{}]}{}',
    '{"passes": [{},]}',
    '{"passes": [{"x": NaN}]}',
    "{'passes': [{}]}",
    '{"a":' * 5000 + "1" + "}" * 4999,
)


def test_malformed_body_is_marked_for_retry_and_yields_no_rows(spark):
    responses = make_df(
        spark,
        schemas.RESPONSES,
        [make_response(n, "events", body) for n, body in enumerate(MALFORMED_BODIES)],
    )
    assert values(classify_responses(responses), "state", "item_count") == [
        ("retry", 0)
    ] * len(MALFORMED_BODIES)
    assert parse_events(responses).isEmpty()


def test_classifies_responses_by_request_validity_status_code_and_item_count(spark):
    cases = [
        (make_response(0, "events", make_events_body(2)), "loaded"),
        (make_response(1, "events", {"passes": []}), "empty"),
        (make_response(2, "events", "gone", status_code=404), "empty"),
        (make_response(3, "events", make_events_body(), status_code=500), "retry"),
        (make_response(4, "events", make_events_body(), status_code=None), "retry"),
        (make_response(5, "events", make_events_body(), player_id=None), "invalid"),
        (make_response(6, "odds", {}, status_code=404), "invalid"),
        (make_response(7, "shots", {"other": [{}]}), "empty"),
    ]
    responses = make_df(spark, schemas.RESPONSES, [row for row, _ in cases] * 2)
    assert values(classify_responses(responses), "response_id", "state") == list(
        enumerate(state for _, state in cases)
    )


def test_parse_events_treats_each_top_level_array_as_category(spark):
    body = {
        "passes": [{}, {}],
        "new kind": [{}],
        "none": [],
        "rating": 7.1,
        "meta": {"inner": [{}]},
        "text": "[{}]",
    }
    responses = make_df(
        spark, schemas.RESPONSES, [make_response(1, "events", body)] * 2
    )
    assert values(parse_events(responses), "event_category", "item_no") == [
        ("new kind", 0),
        ("passes", 0),
        ("passes", 1),
    ]
    assert values(parse_events(responses, ["new kind"]), "event_category") == [
        "new kind"
    ]


def test_parse_lineups_fills_defaults_and_preserves_array_indices(spark):
    substitute = {
        "player": {"id": 8},
        "position": None,
        "substitute": True,
        "statistics": None,
    }
    body = {
        "away": {
            "players": [
                {"player": {"name": "No id"}},
                {"player": {"id": 7}},
                substitute,
            ]
        }
    }
    players = parse_lineups(
        make_df(spark, schemas.RESPONSES, [make_response(1, "lineups", body)])
    )
    assert values(
        players,
        "item_no",
        "team_side",
        "player_position",
        "is_starter",
        "minutes_played",
    ) == [
        (1, "away", "N/A", True, 0),
        (2, "away", "N/A", False, 0),
    ]


def test_flatten_fields_handles_deep_nesting_and_drops_excluded_fields(spark):
    nested = 1.5
    for _ in range(300):
        nested = {"d": nested}
    item = {
        **nested,
        "tags": [1, [2]],
        "by": None,
        "ok": False,
        "clip": {"slug": "x", "videoSlug": "é\ud800"},
        "empty": {},
    }
    fields_df = flatten_fields(
        make_df(
            spark,
            schemas.RESPONSES,
            [make_response(1, "shots", {"shotmap": [item, {}]})],
        )
    )
    assert values(
        fields_df,
        "field_path",
        "value_type",
        "text_value",
        "number_value",
        "list_size",
        "list_json",
    ) == [
        ("by", "null", None, None, None, None),
        ("clip.videoSlug", "string", "é?", None, None, None),
        (".".join("d" * 300), "number", None, 1.5, None, None),
        ("ok", "boolean", "false", None, None, None),
        ("tags", "list", None, None, 2, "[1,[2]]"),
    ]


def test_structs_flatten_to_dotted_columns_and_exclusion_is_case_sensitive(spark):
    nested_df = spark.sql(
        "SELECT struct(1 AS id, struct('x' AS slug, 'y' AS videoSlug) AS `a.b`) player, array(1) tags"
    )
    flattened_df = drop_columns_matching(flatten_structs(nested_df))
    assert flattened_df.first().asDict() == {
        "player.id": 1,
        "player.a.b.videoSlug": "y",
        "tags": [1],
    }
