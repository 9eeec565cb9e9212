from collections import Counter
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from namewatch.llm import queries
from namewatch.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_ranges,
    write_shards,
)
from tests.llm.corpus import documents, load_sample_texts, with_clashing_columns
from tests.support.builders import make_df, rows


def shard_sizes(sharded) -> Counter:
    sizes = Counter()
    for shard, slot in rows(sharded, "shard", "slot"):
        assert slot == sizes[shard]
        sizes[shard] += 1
    return sizes


def make_empty_documents(spark, count: int):
    return spark.range(count, numPartitions=4).select(
        F.col("id").alias("doc_id"), F.lit("").alias("text")
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (4, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    coordinates = [
        F.shiftright("id", axis * bits) % 2**bits for axis in range(dimensions)
    ]
    path = rows(
        spark.range(2 ** (dimensions * bits)).select(
            hilbert_index(coordinates, bits), *coordinates
        )
    )
    assert [point[0] for point in path] == list(range(len(path)))
    assert all(
        sum(abs(a - b) for a, b in zip(previous[1:], current[1:])) == 1
        for previous, current in pairwise(path)
    )


def test_sample_shards_have_balanced_row_counts(spark, sample_dir):
    sharded = queries.document_shards(spark, sample_dir)
    sizes = shard_sizes(sharded)
    assert (
        set(sizes) == set(range(24)) and max(sizes.values()) - min(sizes.values()) <= 1
    )
    expected = [
        (doc_id, len(text.encode()) + 8)
        for doc_id, text in sorted(load_sample_texts(sample_dir).items())
    ]
    assert rows(sharded, "doc_id", "size") == expected


def test_filter_on_either_dimension_prunes_most_written_shards(
    spark, either_size, tmp_path
):
    doc_id = F.col("doc_id")
    docs = make_empty_documents(spark, 4096).withColumns(
        {
            "source": F.format_string("source-%02d", doc_id % 64),
            "length": F.pow(1.2, F.floor(doc_id / 64)),
        }
    )
    write_shards(
        assign_shards(docs, ["source", "length"], 16), str(tmp_path / "shards")
    )
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert set(shard_sizes(stored).values()) == {256}
    ranges = compute_shard_ranges(stored, ["source", "length"])
    assert ranges.filter("'source-20' BETWEEN source_min AND source_max").count() == 4
    assert ranges.filter("100 BETWEEN length_min AND length_max").count() == 4


def test_shard_weights_are_balanced_within_max_row_weight(spark, either_size):
    weight = F.col("doc_id") % 97 + 1
    sharded = assign_shards(make_empty_documents(spark, 3000), [weight], 7, weight)
    assert shard_sizes(sharded).total() == 3000
    totals = [total for _, total in rows(sharded.groupBy("shard").agg(F.sum(weight)))]
    assert len(totals) == 7 and all(
        abs(total - sum(totals) / 7) <= 97 for total in totals
    )


def test_edge_case_and_duplicate_rows_are_sharded_evenly(spark):
    edge_cases = [
        (None, None, None),
        (1, "", "en"),
        (2, "x" * 2_000_000, ""),
        *[(3, "same", "de")] * 57,
    ]
    docs = with_clashing_columns(make_df(spark, "documents", edge_cases)).withColumn(
        "shard", F.lit("replaced")
    )
    sharded = assign_shards(docs, ["lang", "source", F.lit(date(2025, 1, 6))], 6)
    assert sharded.columns == [*docs.columns[:-1], "curve", "shard", "slot"]
    assert shard_sizes(sharded) == dict.fromkeys(range(6), 10)


def test_handles_fewer_rows_than_shards(spark):
    assert list(
        shard_sizes(
            assign_shards(make_empty_documents(spark, 3), ["doc_id"], 24)
        ).values()
    ) == [1, 1, 1]
    assert rows(assign_shards(documents(spark, []), ["doc_id"], 24)) == []
