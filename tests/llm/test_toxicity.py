from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from namewatch.llm import queries
from namewatch.llm.documents import read_corpus_table
from namewatch.llm.segments import Segment, fit_null_distribution, find_maximal_segments
from namewatch.llm.toxicity import drop_toxic, fit_toxicity, score_documents
from tests.llm.corpus import documents, generate_text, with_clashing_columns, words
from tests.support.builders import make_df, rows

# Synthetic words are used in place of real insults.
INSULTS = ["blargh", "snorkwit", "grumbuzzle", "grumbuzzler", "grumbuzzling"]
NEUTRAL_WORDS = words("everyday", 300)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def clean(seed: int, num_words: int) -> list[str]:
    return Random(seed).choices(NEUTRAL_WORDS, k=num_words)


def toxic(seed: int) -> list[str]:
    tokens = clean(seed, 60) + Random(seed).choices(INSULTS, k=3)
    Random(seed).shuffle(tokens)
    return tokens


@pytest.fixture(scope="module")
def model(spark):
    duplicate_text = " ".join(toxic(0)) + " " + generate_text("rare", 20)
    texts = [
        " ".join(toxic(seed) if seed < 60 else clean(seed, 80)) for seed in range(400)
    ] + [duplicate_text] * 50
    labels = [(doc_id, int(not 60 <= doc_id < 400)) for doc_id in range(450)] + [
        (None, 1),
        (70, None),
        (1, 0),
        (99, 7),
    ]
    return fit_toxicity(
        documents(spark, enumerate(texts)),
        make_df(spark, LABELS_SCHEMA, labels),
        examples_per_class=300,
    )


def brute_force_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int]]:
    """Find the highest-scoring segment, breaking ties by shortest length, then recurse on both sides."""
    spans = [
        (sum(scores[i:j]), i - j, i, j)
        for i in range(start, end)
        for j in range(i + 1, end + 1)
    ]
    best_score, _, i, j = max(spans, default=(0, 0, 0, 0))
    if best_score <= 0:
        return []
    return [
        *brute_force_segments(scores, start, i),
        (i, j),
        *brute_force_segments(scores, j, end),
    ]


@given(st.lists(st.integers(-6, 6), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_segments = [
        Segment(i, i + 1, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert [
        segment[:2] for segment in find_maximal_segments(positive_segments)
    ] == brute_force_segments(scores, 0, len(scores))


def test_fit_null_distribution_recovers_gumbel_parameters():
    rng = np.random.default_rng(1)
    lengths = rng.integers(50, 5000, 20_000)
    distribution = fit_null_distribution(
        ((rng.gumbel(size=len(lengths)) + np.log(0.001 * lengths)) / 0.4).clip(0),
        lengths,
    )
    assert distribution == pytest.approx((0.001, 0.4), rel=0.06)


@pytest.mark.parametrize(
    ("tables", "least_recall"), [("sample_dir", 0.8), ("large_sample_dir", 0.88)]
)
def test_held_out_recall_and_precision_meet_thresholds(
    request, spark, tables, least_recall
):
    data_dir = request.getfixturevalue(tables)
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    outcomes = rows(
        held_out_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= least_recall * (true_positives + false_negatives)
    assert true_positives >= 0.94 * (true_positives + false_positives)


def test_finds_all_toxic_passages_in_long_document(spark, model):
    tokens = [
        *clean(1, 100_000),
        *INSULTS,
        *clean(2, 100_000),
        "BLARGH!",
        *clean(3, 3),
        "“snorkwit”",
        *INSULTS,
    ]
    ((_, _, predicted, passages),) = rows(
        score_documents(documents(spark, [(1, " ".join(tokens))]), model)
    )
    assert predicted == 1
    assert [(passage["first_word"], passage["n_words"]) for passage in passages] == [
        (100_000, 5),
        (200_005, 10),
    ]


def test_model_generalises_only_shared_stems_and_learns_no_words_from_duplicates(
    spark, model
):
    texts = [
        "grumbuzzled grumbuzzlish grumbuzzly",
        "snorkel blarney snorkelling",
        generate_text("rare", 20),
    ]
    assert rows(
        score_documents(documents(spark, enumerate(texts)), model),
        "doc_id",
        "predicted",
    ) == [
        (0, 1),
        (1, 0),
        (2, 0),
    ]


def test_scoring_and_filtering_handle_edge_case_rows(spark, model):
    toxic_text = " ".join(INSULTS)
    docs_df = with_clashing_columns(
        documents(spark, [(1, None), (2, ""), (2, ""), (3, "… !"), (None, toxic_text)])
    )
    scored_rows = rows(score_documents(docs_df, model), "doc_id", "predicted", "score")
    assert [row[:2] for row in scored_rows] == [
        (None, 1),
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 0),
    ]
    assert all(0 <= score <= 1 for *_, score in scored_rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows(filtered_df, "doc_id", "score") == [
        (doc_id, "mine") for doc_id in (1, 2, 2, 3)
    ]
    assert score_documents(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 1)]], ids=["no labels", "one class"])
def test_model_trained_with_missing_class_drops_no_documents(spark, labels):
    docs_df = documents(spark, [(1, " ".join(INSULTS)), (2, None)])
    assert (
        drop_toxic(
            docs_df, fit_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels))
        ).count()
        == 2
    )
