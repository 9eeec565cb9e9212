from pathlib import Path

import pytest

import corpus_pipeline
from namewatch.llm.documents import read_corpus_table
from namewatch.plans.lineage import materialize
from tests.llm.corpus import run_corpus_sql, generate_text, with_clashing_columns
from tests.support.builders import make_df, rows
from tests.support.faults import losing_shuffle_output


def test_each_stage_retains_expected_edge_case_rows(spark, sample_dir):
    toxic_sql = "SELECT string_agg(text, ' ') FROM documents JOIN labels USING (doc_id) WHERE toxic = 1"
    clean_text = generate_text("story", 200)
    toxic_text = run_corpus_sql(toxic_sql, sample_dir)[0][0].as_py()
    edge_cases = [
        (1, clean_text),
        (1, clean_text),
        (2, clean_text),
        (3, clean_text + " more"),
        (4, toxic_text),
        (5, None),
        (6, ""),
        (None, "no id"),
    ]
    docs, ids_per_stage = (
        with_clashing_columns(make_df(spark, "documents", edge_cases)),
        [],
    )
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        ids_per_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])
    assert ids_per_stage == [
        [None, 1, 1, 2, 3, 5, 6],
        [None, 1, 3, 5],
        [None, 1, 5],
        [None, 1, 5],
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, sample_dir, stage):
    assert stage(spark, make_df(spark, "documents", []), sample_dir).count() == 0


def test_pipeline_retains_clean_documents_despite_shuffle_output_loss(
    spark, sample_dir
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rows-*"))
    with losing_shuffle_output(spark, first_after=2):
        packed = corpus_pipeline.run(spark, sample_dir)
    assert len(set(checkpoint_dir.glob("*/rows-*")) - existing_checkpoints) == 1
    retained_docs = read_corpus_table(spark, sample_dir, "documents").join(
        packed, "doc_id", "left_semi"
    )
    assert (
        700 < retained_docs.count() == retained_docs.select("text").distinct().count()
    )
    assert (
        retained_docs.join(
            read_corpus_table(spark, sample_dir, "labels").filter("toxic = 1"), "doc_id"
        ).count()
        <= 5
    )
    assert (
        packed.groupBy("doc_id", "doc_tokens")
        .sum("length")
        .filter("doc_tokens != `sum(length)`")
        .isEmpty()
    )
