"""Declared schemas of the collector's tables, which are the inputs of every job."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per calendar entry. A rescheduled match appears more than once.
CALENDAR = _schema(
    match_id=LongType(),
    home_team=StringType(),
    away_team=StringType(),
    round=IntegerType(),
    status=StringType(),
    start_timestamp=LongType(),
    season_id=LongType(),
)

# One row per player in a match lineup, including unused substitutes.
LINEUPS = _schema(
    match_id=LongType(),
    round=IntegerType(),
    team_side=StringType(),
    player_id=LongType(),
    player_name=StringType(),
    player_position=StringType(),
    is_starter=BooleanType(),
    minutes_played=IntegerType(),
)

# One row per action. Actions have no ID or timestamp, so identical rows are separate actions, not duplicates.
# Coordinates range from 0 to 100, attacking towards x = 100.
EVENTS = _schema(
    match_id=LongType(),
    player_id=LongType(),
    event_category=StringType(),
    event_action_type=StringType(),
    outcome=BooleanType(),
    keypass=BooleanType(),
    is_assist=BooleanType(),
    is_long_ball=BooleanType(),
    player_coordinates_x=DoubleType(),
    player_coordinates_y=DoubleType(),
    pass_end_coordinates_x=DoubleType(),
    pass_end_coordinates_y=DoubleType(),
)

# One row per shot. Unlike in EVENTS, x is measured from the opponent's goal line.
SHOTS = _schema(
    id=LongType(),
    match_id=LongType(),
    time_minute=IntegerType(),
    player_id=LongType(),
    player_name=StringType(),
    player_position=StringType(),
    is_home=BooleanType(),
    shot_type=StringType(),
    goal_type=StringType(),
    situation=StringType(),
    body_part=StringType(),
    player_coordinates_x=DoubleType(),
    player_coordinates_y=DoubleType(),
    xg=DoubleType(),
    xgot=DoubleType(),
)

# File listing of a store that holds one data file or "no data" marker per completed request.
STORED_FILES = _schema(
    file_path=StringType(), size_bytes=LongType(), modified_at=TimestampType()
)

# One row per delivery of an API response. Rows with the same response_id are duplicates.
RESPONSES = _schema(
    response_id=LongType(),
    kind=StringType(),
    season_id=LongType(),
    round=IntegerType(),
    match_id=LongType(),
    player_id=LongType(),
    fetched_at=TimestampType(),
    status_code=IntegerType(),
    body=StringType(),
)

# One row per events or shots request. batch_id identifies the response batch that set the state, if any.
LEDGER = _schema(
    kind=StringType(),
    match_id=LongType(),
    player_id=LongType(),
    state=StringType(),
    batch_id=StringType(),
)


def merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Return ``schema`` followed by the fields found only in ``other``. Names are case-insensitive, as in Spark."""
    existing_names = {name.lower() for name in schema.names}
    return StructType(
        [
            *schema,
            *(field for field in other if field.name.lower() not in existing_names),
        ]
    )
