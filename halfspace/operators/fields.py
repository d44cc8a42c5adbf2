"""Discover and flatten feed fields, including those outside the declared schema."""

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from halfspace.frames import aggregate, project, quoted, union_all
from halfspace.functions.json_leaves import leaves_of
from halfspace.operators.responses import (
    FEEDS,
    IGNORED_FIELDS,
    SHOTS,
    LINEAGE_COLUMNS,
    Feed,
    parse_distinct_responses,
    items,
)


def _leaf_columns(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_columns(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name)


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten nested structs into columns named ``parent.child``. Arrays are left unchanged."""
    paths = _leaf_columns(df.schema)
    return df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted(separator.join(path))}"
            for path in paths
        )
    )


def drop_columns_matching(
    df: DataFrame, substrings: Collection[str] = IGNORED_FIELDS
) -> DataFrame:
    """Drop columns whose name contains any of ``substrings`` (case-sensitive)."""
    return df.selectExpr(
        *(
            quoted(name)
            for name in df.columns
            if not any(substring in name for substring in substrings)
        )
    )


def with_declared_names(df: DataFrame, feed: Feed) -> DataFrame:
    """Rename the feed's source fields, nested or dotted, to their declared names and drop its ignored fields."""
    flattened = drop_columns_matching(flatten_structs(df), feed.noise)
    return flattened.withColumnsRenamed(
        {path: name for name, path in feed.fields.items()}
    )


def flatten_fields(responses: DataFrame, feed: Feed = SHOTS) -> DataFrame:
    """Return one row per leaf field of each feed item, declared or not, excluding ignored fields."""
    feed_items = items(parse_distinct_responses(responses, feed), feed, "variant")
    return project(
        project(
            feed_items, *LINEAGE_COLUMNS, "list_name", f"inline({leaves_of('item')})"
        ).filter(~feed.is_noise("field_path")),
        *LINEAGE_COLUMNS,
        "list_name",
        "field_path",
        "value_type",
        text_value="if(value_type IN ('string', 'boolean'), string(value), NULL)",
        number_value="if(value_type = 'number', double(value), NULL)",
        list_size="if(value_type = 'list', size(CAST(value AS ARRAY<VARIANT>)), NULL)",
        list_json="if(value_type = 'list', to_json(value), NULL)",
    )


def field_census(responses: DataFrame) -> DataFrame:
    """Profile the fields observed in each feed's items: type, frequency, and when they were first and last seen."""
    field_key = ["kind", "field_path", "value_type"]
    fields_expr = f"inline(array_distinct(transform({leaves_of('item')}, leaf -> struct(leaf.field_path, leaf.value_type))))"

    def count_fields_per_response(feed: Feed) -> DataFrame:
        feed_items = items(parse_distinct_responses(responses, feed), feed, "variant")
        fields = project(
            feed_items,
            "response_id",
            "fetched_at",
            "kind",
            f"{fields_expr} AS (field_path, value_type)",
        )
        return aggregate(
            fields, ["response_id", "fetched_at", *field_key], elements="count(*)"
        )

    return aggregate(
        union_all(map(count_fields_per_response, FEEDS)),
        field_key,
        elements="sum(elements)",
        responses="count(*)",
        first_seen="min(fetched_at)",
        last_seen="max(fetched_at)",
    )
