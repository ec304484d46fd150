"""Compare every exact query with its reference SQL on sample data, edge cases and empty tables."""

import pytest

from plumehouse import queries
from plumehouse.queries import sql
from tests.support import assert_same_table, run_sql

QUERIES = queries.discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["awkward", "sample", "empty"])
def test_query_matches_its_sql(request, computed_ahead, spark, folders, data, name):
    def run_query_and_sql(data, name):
        return QUERIES[name](spark, folders[data]).toArrow(), run_sql(
            folders[data], sql.statement(name)
        )

    actual, expected = computed_ahead(request, run_query_and_sql)
    assert_same_table(actual, expected)
    assert (
        expected.num_rows or data == "empty"
    ), "the data should give this query something to find"


def test_only_approximations_models_and_pipelines_lack_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        "approx_station_counts",
        "approx_value_percentiles",
        "pm25_next_day_model",
        "hazard_risk_model",
        "station_profile_clusters",
        "plume_concentration_forecast",
        "plume_forecast_skill",
        "district_plume_skill",
        "scheduled_refresh",
        "incremental_refresh",
        "compact_stream_archive",
    }
