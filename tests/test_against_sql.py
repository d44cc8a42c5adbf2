"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from halfspace.cli import QUERIES
from halfspace.operators import skew
from halfspace.queries.statements import has_statement, load_statement
from tests.comparing import assert_same_rows, run_sql
from tests.stopping import losing_shuffle_files


@pytest.fixture(scope="class")
def results(request, spark, export):
    """Yield a result future per selected query. Queries run concurrently because planning dominates on small data."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda query: query(spark, export).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


class TestEveryStatedQuery:
    @pytest.mark.parametrize("name", list(filter(has_statement, QUERIES)))
    def test_matches_sql(self, results, export, name):
        assert_same_rows(results[name].result(), run_sql(load_statement(name), export))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name",
    ["player_club_spells", "team_rolling_form", "squad_report", "club_percentiles"],
)
def test_matches_sql_when_groups_span_many_partitions(spark, export, name):
    assert_same_rows(
        QUERIES[name](spark, export), run_sql(load_statement(name), export)
    )


@pytest.mark.parametrize(
    "name", ["silver_actions", "team_zone_threat_map", "player_career_profile"]
)
def test_matches_sql_with_many_hot_keys(spark, export, name, monkeypatch):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 30)
    assert_same_rows(
        QUERIES[name](spark, export), run_sql(load_statement(name), export)
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name", ["scouting_report", "player_club_spells", "ingest_events"]
)
def test_matches_sql_after_stage_retries(spark, export, name):
    with losing_shuffle_files(spark):
        result = QUERIES[name](spark, export).toArrow()
    assert_same_rows(result, run_sql(load_statement(name), export))
