"""Queries that use row numbering, salting or iteration must return the same rows when Spark recomputes stages."""

import pytest

from namewatch.queries import archive, archive_sql, graphs, graphs_sql, runs, runs_sql
from tests.support.comparison import assert_same_table, run_sql
from tests.support.faults import losing_shuffle_output


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            runs.top_entities_report, runs_sql.TOP_ENTITIES_REPORT, id="statistics"
        ),
        pytest.param(
            archive.as_of_entity_counts,
            archive_sql.AS_OF_ENTITY_COUNTS,
            id="salt and blocks",
        ),
        pytest.param(
            graphs.resolve_aliases, graphs_sql.RESOLVE_ALIASES, id="iterations"
        ),
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, as_if_large, query, sql
):
    with losing_shuffle_output(spark):
        result = query(spark, sample_dir).toArrow()
    assert_same_table(result, run_sql(sql, sample_dir))
