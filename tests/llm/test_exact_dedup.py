from pyspark.sql import functions as F

from namewatch.llm import exact_dedup, queries, queries_sql
from namewatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import run_corpus_sql, documents, with_clashing_columns
from tests.support.builders import executed_plan, rows
from tests.support.comparison import assert_same_table

LONG_TEXT = "x" * 3_000_000
EDGE_CASE_ROWS = [
    (3, "a"),
    (1, "a"),
    (1, "a"),
    (None, "a"),
    (2, "a "),
    (4, "A"),
    (5, None),
    (6, ""),
    (None, "b"),
    (7, LONG_TEXT),
    (8, LONG_TEXT),
    (9, LONG_TEXT + "y"),
]
EXPECTED_GROUPS = [
    (None, None, 1, True),
    (None, 1, 4, False),
    (1, 1, 4, True),
    (1, 1, 4, True),
    (2, 2, 1, True),
    (3, 1, 4, False),
    (4, 4, 1, True),
    (5, 5, 2, True),
    (6, 5, 2, False),
    (7, 7, 2, True),
    (8, 7, 2, False),
    (9, 9, 1, True),
]


def groups(spark) -> list[tuple]:
    result = find_exact_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    return rows(result, "doc_id", "keep_id", "group_size", "kept")


def test_sample_matches_sql_without_python_udfs(spark, sample_dir):
    result = queries.exact_duplicate_groups(spark, sample_dir)
    assert_same_table(
        result.toArrow(), run_corpus_sql(queries_sql.EXACT_DUPLICATE_GROUPS, sample_dir)
    )
    assert "Python" not in executed_plan(result)


def test_groups_nulls_duplicate_rows_and_long_texts(spark, either_size):
    assert groups(spark) == EXPECTED_GROUPS


def test_hash_collisions_do_not_merge_distinct_texts(spark, either_size, monkeypatch):
    monkeypatch.setattr(exact_dedup, "content_hash", lambda text: F.length(text) % 2)
    assert groups(spark) == EXPECTED_GROUPS
    assert drop_exact_duplicates(documents(spark, EDGE_CASE_ROWS)).count() == 7


def test_keeps_one_complete_row_per_text(spark, either_size):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated = drop_exact_duplicates(docs, keep="largest")
    assert deduplicated.dtypes == docs.dtypes
    assert rows(deduplicated, "doc_id", "hash") == [
        (doc_id, "mine") for doc_id in (None, 2, 3, 4, 6, 8, 9)
    ]


def test_hot_key_is_deduplicated_before_shuffle(spark):
    docs = spark.range(3000, numPartitions=4).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )
    assert "1, Partial" in executed_plan(drop_exact_duplicates(docs))


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )
