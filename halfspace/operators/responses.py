"""Parse the feed's JSON responses into typed rows. A bad response yields no rows and never fails a job."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, contains, lit

from halfspace import schemas
from halfspace.frames import with_column_exprs, project
from halfspace.operators.ordering import first_per_group

# Lineage of a parsed row: the source response and the item's index in its list.
LINEAGE_COLUMNS = ("response_id", "item_no")

FETCH_ORDER = ("fetched_at", "response_id")

# Field name substrings that identify shot map presentation details rather than match data.
IGNORED_FIELDS = ("fieldTranslations", "slug", "userCount")


@dataclass(frozen=True)
class Feed:
    """Specification of a response kind: its request keys, the JSON paths of its item lists and its item schema."""

    kind: str
    request_keys: tuple[str, ...]
    lists: Mapping[str, str] | None
    item_type: str
    fields: Mapping[str, str]
    noise: tuple[str, ...] = ()

    @property
    def is_request(self) -> str:
        """SQL predicate matching responses of this kind whose request keys are all non-null."""
        return " AND ".join(
            [
                f"kind = '{self.kind}'",
                *(f"{key} IS NOT NULL" for key in self.request_keys),
            ]
        )

    def item_lists(self, item_type: str | None = None) -> str:
        """Build a SQL map of the item lists in ``document`` by name. If ``lists`` is None, use every top-level list."""
        array_type = f"array<{item_type or self.item_type}>"
        if self.lists is None:
            return f"try_variant_get(document, '$[0]', 'map<string, {array_type}>')"
        entries = (
            f"'{name}', try_variant_get(document, '$[0].{path}', '{array_type}')"
            for name, path in self.lists.items()
        )
        return f"map({', '.join(entries)})"

    def declared_item(self, variant: str) -> str:
        """Build a SQL expression that casts a variant item to the declared item schema."""
        return f"try_variant_get({variant}, '$', '{self.item_type}')"

    def is_noise(self, field_path: Column | str) -> Column:
        return reduce(
            or_,
            (contains(field_path, lit(substring)) for substring in self.noise),
            lit(False),
        )

    @property
    def item_count(self) -> str:
        """SQL expression for the number of items in ``document``."""
        lists = f"map_values({self.item_lists('struct<>')})"
        return f"coalesce(aggregate({lists}, 0, (total, items) -> total + coalesce(array_size(items), 0)), 0)"


CALENDAR = Feed(
    kind="calendar",
    request_keys=("round",),
    lists={"events": "events"},
    item_type="""struct<id: bigint, homeTeam: struct<name: string>, awayTeam: struct<name: string>,
        status: struct<description: string>, startTimestamp: bigint>""",
    fields={
        "match_id": "id",
        "home_team": "homeTeam.name",
        "away_team": "awayTeam.name",
        "status": "status.description",
        "start_timestamp": "startTimestamp",
    },
)

LINEUPS = Feed(
    kind="lineups",
    request_keys=("match_id",),
    lists={"home": "home.players", "away": "away.players"},
    item_type="""struct<player: struct<id: bigint, name: string>, position: string, substitute: boolean,
        statistics: struct<minutesPlayed: int>>""",
    fields={
        "player_id": "player.id",
        "player_name": "player.name",
        "player_position": "position",
        "substitute": "substitute",
        "minutes_played": "statistics.minutesPlayed",
    },
)

EVENTS = Feed(
    kind="events",
    request_keys=("match_id", "player_id"),
    lists=None,
    item_type="""struct<eventActionType: string, outcome: boolean, keypass: boolean, isAssist: boolean,
        isLongBall: boolean, playerCoordinates: struct<x: double, y: double>,
        passEndCoordinates: struct<x: double, y: double>>""",
    fields={
        "event_action_type": "eventActionType",
        "outcome": "outcome",
        "keypass": "keypass",
        "is_assist": "isAssist",
        "is_long_ball": "isLongBall",
        "player_coordinates_x": "playerCoordinates.x",
        "player_coordinates_y": "playerCoordinates.y",
        "pass_end_coordinates_x": "passEndCoordinates.x",
        "pass_end_coordinates_y": "passEndCoordinates.y",
    },
)

SHOTS = Feed(
    kind="shots",
    request_keys=("match_id",),
    lists={"shotmap": "shotmap"},
    item_type="""struct<id: bigint, time: int, player: struct<id: bigint, name: string, position: string>,
        isHome: boolean, shotType: string, goalType: string, situation: string, bodyPart: string,
        playerCoordinates: struct<x: double, y: double>, xg: double, xgot: double>""",
    fields={
        "id": "id",
        "time_minute": "time",
        "player_id": "player.id",
        "player_name": "player.name",
        "player_position": "player.position",
        "is_home": "isHome",
        "shot_type": "shotType",
        "goal_type": "goalType",
        "situation": "situation",
        "body_part": "bodyPart",
        "player_coordinates_x": "playerCoordinates.x",
        "player_coordinates_y": "playerCoordinates.y",
        "xg": "xg",
        "xgot": "xgot",
    },
    noise=IGNORED_FIELDS,
)

FEEDS = (CALENDAR, LINEUPS, EVENTS, SHOTS)

# SQL expression for the home and away entries in a lineup ``document`` that have a player id.
LISTED_PLAYERS = f"""filter(
    flatten(array_compact(map_values({LINEUPS.item_lists()}))), entry -> entry.player.id IS NOT NULL)"""


def _prevent_inlining(expr: str) -> str:
    """Wrap an expression in a generator so the optimizer does not inline it into every filter that references it."""
    return f"explode(array({expr}))"


def with_parsed_documents(responses: DataFrame) -> DataFrame:
    """Add ``document``, a variant whose element ``$[0]`` is the parsed body.

    ``document`` and ``body`` are null unless the status is 200 and the whole body is one JSON object. Spark's parsers
    stop after the first value and ignore trailing content. To detect that, the body is wrapped in an array with its
    own hash as a sentinel, and is valid only if the second parsed element equals that hash.
    """
    starts_with_brace = r"startswith(trim(LEADING ' \t\r\n' FROM body), '{')"
    wrapped_body = f"if(status_code = 200 AND {starts_with_brace}, concat('[', body, ',', xxhash64(body), ']'), NULL)"
    parsed = project(
        responses, "*", document=_prevent_inlining(f"try_parse_json({wrapped_body})")
    )
    is_fully_parsed = "try_variant_get(document, '$[1]', 'bigint') = xxhash64(body)"
    return with_column_exprs(
        parsed,
        **{
            name: f"if({is_fully_parsed}, {name}, NULL)"
            for name in ("document", "body")
        },
    )


def with_response_states(responses: DataFrame) -> DataFrame:
    """Add ``document``, ``item_count`` and ``state`` to every response, including duplicate deliveries.

    A response is 'loaded' if it contains items, 'empty' if the feed reports none (including status 404),
    'invalid' if its request is malformed, and 'retry' otherwise.
    """
    count_cases = " ".join(
        f"WHEN {feed.is_request} THEN {feed.item_count}" for feed in FEEDS
    )
    with_counts = project(
        with_parsed_documents(responses),
        "*",
        item_count=_prevent_inlining(f"CASE {count_cases} END"),
    )
    return with_column_exprs(
        with_counts,
        state="""CASE WHEN item_count IS NULL THEN 'invalid' WHEN item_count > 0 THEN 'loaded'
            WHEN document IS NOT NULL OR status_code = 404 THEN 'empty' ELSE 'retry' END""",
        item_count="coalesce(item_count, 0)",
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each distinct response's state and item count. Bodies are dropped before the shuffle."""
    return project(
        with_response_states(responses), "response_id", "kind", "state", "item_count"
    ).distinct()


def parse_distinct_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate a feed's HTTP 200 responses by ``response_id`` and parse them."""
    return with_parsed_documents(
        responses.filter(f"{feed.is_request} AND status_code = 200").dropDuplicates(
            ["response_id"]
        )
    )


def select_response_per_request(
    responses: DataFrame, feed: Feed, partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Select the earliest 'loaded' or 'empty' response per request, falling back to a 'retry'.

    If the responses are already partitioned by ``partition_keys`` that identify the request, no shuffle is needed.
    """
    classified = with_response_states(responses.filter(feed.is_request))
    return first_per_group(
        classified,
        partition_keys or feed.request_keys,
        [F.expr("state = 'retry'"), *FETCH_ORDER],
    )


def items(documents: DataFrame, feed: Feed, item_type: str | None = None) -> DataFrame:
    """Explode documents into one row per ``item``, with its ``list_name`` and zero-based index ``item_no``.

    Items use the feed's declared schema unless another ``item_type``, such as 'variant', is given.
    """
    lists = documents.selectExpr(
        "*", f"explode({feed.item_lists(item_type)}) AS (list_name, item)"
    )
    return lists.drop("document", "body").selectExpr(
        "* EXCEPT (item)", "posexplode(item) AS (item_no, item)"
    )


def _extract_item_fields(listed: DataFrame, feed: Feed) -> DataFrame:
    return with_column_exprs(
        listed, **{name: f"item.{path}" for name, path in feed.fields.items()}
    )


def calendar_rows(listed: DataFrame, *also: str) -> DataFrame:
    """Convert calendar items to match rows. Season and round come from the request, not the response body."""
    return project(
        _extract_item_fields(listed, CALENDAR),
        *LINEAGE_COLUMNS,
        *schemas.CALENDAR.names,
        *also,
    )


def lineup_rows(listed: DataFrame, *also: str) -> DataFrame:
    """Convert lineup items to player rows, filling in defaults and dropping entries without a player id."""
    players = with_column_exprs(
        _extract_item_fields(listed, LINEUPS).filter("player_id IS NOT NULL"),
        team_side="list_name",
        player_position="coalesce(player_position, 'N/A')",
        is_starter="substitute IS NOT TRUE",
        minutes_played="coalesce(minutes_played, 0)",
    )
    return project(
        players,
        *LINEAGE_COLUMNS,
        *(name for name in schemas.LINEUPS.names if name != "round"),
        *also,
    )


def event_rows(listed: DataFrame, *also: str) -> DataFrame:
    """Convert event items to action rows. The list name becomes the category, even if it is unrecognized."""
    actions = with_column_exprs(
        _extract_item_fields(listed, EVENTS), event_category="list_name"
    )
    return project(actions, *LINEAGE_COLUMNS, *schemas.EVENTS.names, *also)


def shot_rows(listed: DataFrame, *also: str) -> DataFrame:
    """Convert shot map items to shot rows, including own goals and shots without an id."""
    return project(
        _extract_item_fields(listed, SHOTS),
        *LINEAGE_COLUMNS,
        *schemas.SHOTS.names,
        *also,
    )


def parse_calendar(responses: DataFrame) -> DataFrame:
    """Parse matches from all valid calendar responses."""
    return calendar_rows(items(parse_distinct_responses(responses, CALENDAR), CALENDAR))


def parse_lineups(responses: DataFrame) -> DataFrame:
    """Parse players from all valid lineup responses."""
    return lineup_rows(items(parse_distinct_responses(responses, LINEUPS), LINEUPS))


def parse_events(
    responses: DataFrame, categories: Collection[str] | None = None
) -> DataFrame:
    """Parse actions from all valid event responses, optionally filtered to ``categories``."""
    event_items = items(parse_distinct_responses(responses, EVENTS), EVENTS)
    return event_rows(
        event_items
        if categories is None
        else event_items.filter(col("list_name").isin(list(categories)))
    )


def parse_shots(responses: DataFrame) -> DataFrame:
    """Parse shots from all valid shot map responses."""
    return shot_rows(items(parse_distinct_responses(responses, SHOTS), SHOTS))
