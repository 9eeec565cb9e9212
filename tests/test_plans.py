"""Tests for the query plan properties needed to scale to large and skewed data."""

from collections import Counter
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from namewatch.operators.counting import count_entities
from namewatch.operators.matching import detections, find_candidate_mentions
from namewatch.operators.ranking import get_top_entities
from namewatch.plans import joins, lineage
from namewatch.plans.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    measure_table_size,
    bloom_prefilter,
    salted_join,
)
from namewatch.plans.ordering import max_before, sum_before, with_running_aggregates
from namewatch.queries import archive, data
from namewatch.sources.tables import read_table
from tests.support.builders import (
    make_dictionary,
    executed_plan,
    make_df,
    post,
    rows,
    settings,
)


def largest_task_share(df) -> float:
    partition_sizes = Counter(rows(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_detection_scans_posts_once_without_shuffle_or_python_udfs(spark, sample_dir):
    posts = read_table(spark, sample_dir, "posts")
    plan = executed_plan(detections(posts, data.entities(spark, sample_dir)))
    assert "ReadSchema: struct<title:string,selftext:string>" in plan
    assert "PushedFilters: [IsNotNull(title)" in plan
    assert plan.count("split(") == 1
    assert "ShuffleQueryStage" not in plan.partition("ReadSchema: struct<title")[0]
    assert "Python" not in plan


def test_dictionary_names_are_deduplicated_before_broadcast(spark):
    posts = make_df(spark, "posts", [post("a", "it it it")])
    plan = executed_plan(
        find_candidate_mentions(posts, make_dictionary(spark, *["IT"] * 100))
    )
    assert "HashAggregate(keys=[name" in plan.partition("BroadcastExchange")[2]


def test_top_k_uses_partial_aggregation_and_avoids_global_sort(spark, sample_dir):
    plan = executed_plan(archive.top_k_entities(spark, sample_dir))
    assert "partial_count" in plan
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, sample_dir):
    counts = count_entities(
        data.posts(spark, sample_dir), data.entities(spark, sample_dir), ["feed_url"]
    )
    assert "10, Partial" in executed_plan(get_top_entities(counts, within=["feed_url"]))


def test_broadcast_check_measures_bytes_not_rows(spark):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert measure_table_size(
            make_df(spark, "name string", [("x",)] * 5)
        ).fits_broadcast
        assert not measure_table_size(
            make_df(spark, "name string", [("x" * 1000,)])
        ).fits_broadcast


def test_derived_lookup_is_remeasured_when_larger_than_its_source(spark):
    names = Lookup(spark.range(10), "id")
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert names.size.fits_broadcast
        assert names.derive(
            names.table.withColumn("tier", F.lit(1))
        ).size.fits_broadcast
        assert not names.derive(
            names.table.withColumn("tier", F.explode(F.lit([1, 2, 3])))
        ).size.fits_broadcast


def test_salted_join_spreads_hot_key_across_tasks(spark, as_if_large):
    facts = spark.range(3000).withColumn("key", F.lit("hot"))
    joined = salted_join(
        facts, make_df(spark, "key string, value int", [("hot", 1), ("hot", 2)]), "key"
    )
    assert joined.count() == 6000
    assert largest_task_share(joined) < 0.25


@pytest.mark.parametrize("used", [3, 100], ids=["few names occur", "many names occur"])
def test_rows_written_scale_with_matches_when_bloom_filter_is_saturated(
    spark, as_if_large, used
):
    names = Lookup(spark.range(-20_000, used).withColumnRenamed("id", "name"), "name")
    tokens = spark.range(100_000).withColumn("name", F.col("id") % 2000)
    assert bloom_prefilter(tokens, names.table, "name").count() == 100_000
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("*/rows-*"))
    assert names.join(names.screen(tokens)).count() == 50 * used
    rows_written = sum(
        spark.read.parquet(str(folder)).count()
        for folder in set(checkpoint_dir.glob("*/rows-*")) - existing_dirs
    )
    assert rows_written <= 51 * used + 500


def test_left_join_with_large_lookup_keeps_unmatched_rows(spark, as_if_large):
    lookup = Lookup(spark.range(0, 12, 3).withColumn("found", F.lit(True)), "id")
    assert rows(lookup.annotate(spark.range(50))) == [
        (n, True if n in (0, 3, 6, 9) else None) for n in range(50)
    ]


def test_semi_and_anti_joins_with_large_lookup_are_exact(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_FILTER_WORDS", 2**20)
    lookup = Lookup(spark.range(0, 600_000, 2), "id")
    facts = spark.range(600_000)
    assert lookup.restrict(facts).count() == lookup.exclude(facts).count() == 300_000
    assert 300_000 < bloom_prefilter(facts, lookup.table, "id").count() < 303_000


def test_running_aggregates_split_skewed_group_and_stay_exact(spark, as_if_large):
    rng = Random(1)
    records = [
        (rng.choice(["hot", f"g{rng.randrange(600)}"]), n, rng.randrange(99))
        for n in range(2000)
    ]
    expected, values_by_group = [], {}
    for group, position, value in records:
        preceding_values = values_by_group.setdefault(group, [])
        expected.append(
            (position, sum(preceding_values), max(preceding_values, default=None))
        )
        preceding_values.append(value)

    df = make_df(spark, "g string, place int, value int", records)
    value = F.col("value")
    result = with_running_aggregates(
        df, ["g"], ["place"], sum=sum_before(value), max=max_before(value)
    )
    assert rows(result, "place", "sum", "max") == expected
    assert largest_task_share(result.filter("g = 'hot'")) < 0.75


def test_temporary_results_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    with lineage.temporary_results(spark):
        (file_uri,) = lineage.materialize(spark.range(3, numPartitions=1)).inputFiles()
        file_path = Path(file_uri.removeprefix("file://"))
        assert file_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert file_path.exists()
    assert not file_path.exists()


def test_materialize_with_cleanup_keeps_only_final_result(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("*/rows-*"))
    result = lineage.materialize_with_cleanup(
        spark, lambda: lineage.materialize(spark.range(3)).filter("id > 0")
    )
    assert len(set(checkpoint_dir.glob("*/rows-*")) - existing_dirs) == 1
    assert rows(result) == [(1,), (2,)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
