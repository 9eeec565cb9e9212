"""Tests that compare every deterministic query with its reference SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from namewatch.queries.catalog import all_queries
from tests.support.builders import large_data_paths
from tests.support.comparison import assert_same_table, run_sql
from tests.support.prefetch import prefetch_query_results


def _get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


parametrize_with_sql = pytest.mark.parametrize(
    "query",
    [
        pytest.param(query, id=name)
        for name, query in all_queries().items()
        if _get_reference_sql(query)
    ],
)
parametrize_without_sql = pytest.mark.parametrize(
    "query",
    [
        pytest.param(query, id=name)
        for name, query in all_queries().items()
        if not _get_reference_sql(query)
    ],
)


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def result_of(cls, request, spark, sample_dir):
        yield from prefetch_query_results(request, spark, sample_dir)

    @parametrize_with_sql
    def test_matches_sql(self, result_of, sample_dir, query):
        assert_same_table(
            result_of(query), run_sql(_get_reference_sql(query), sample_dir)
        )


class TestAwkwardTables:
    @pytest.fixture(scope="class")
    @classmethod
    def result_of(cls, request, spark, awkward_dir):
        yield from prefetch_query_results(request, spark, awkward_dir)

    @parametrize_with_sql
    def test_matches_sql(self, result_of, awkward_dir, query):
        assert_same_table(
            result_of(query), run_sql(_get_reference_sql(query), awkward_dir)
        )


class TestPathsForLargeData:
    """Lower every size threshold so that small tables exercise the large-data code paths."""

    @pytest.fixture(scope="class")
    @classmethod
    def result_of(cls, request, spark, awkward_dir):
        with large_data_paths(spark):
            yield from prefetch_query_results(request, spark, awkward_dir)

    @parametrize_with_sql
    def test_matches_sql(self, result_of, awkward_dir, query):
        assert_same_table(
            result_of(query), run_sql(_get_reference_sql(query), awkward_dir)
        )

    @parametrize_without_sql
    def test_queries_without_sql_return_no_duplicates(self, result_of, query):
        result = result_of(query)
        assert (
            result.group_by(result.column_names).aggregate([]).num_rows
            == result.num_rows
        )


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def result_of(cls, request, spark, empty_dir):
        yield from prefetch_query_results(request, spark, empty_dir)

    @parametrize_with_sql
    def test_matches_sql(self, result_of, empty_dir, query):
        assert_same_table(
            result_of(query), run_sql(_get_reference_sql(query), empty_dir)
        )

    @parametrize_without_sql
    def test_queries_without_sql_return_no_rows(self, result_of, query):
        assert result_of(query).num_rows == 0
